"""Operational reports on the message log, schemas, change records and table files."""
