"""Readers for tables, landed files, databases, legacy ledgers and deliveries."""
