"""Data sources: message logs, the schema registry and recorded offsets."""
