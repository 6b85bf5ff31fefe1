"""End-to-end jobs that read, validate and publish data, and are safe to rerun after an interruption."""
