"""Structured Streaming jobs: topic ingestion, raw archiving and incremental table updates."""
