"""Prepare a text corpus for training language models: filter, deduplicate, mix, encode and pack it.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. *Words* are delimited by
ASCII whitespace and *lines* by line feeds. Nothing else in the library imports this package.
"""
