"""Structured Streaming jobs: statistics, current days and ingestion kept
up to date as rows, files and responses arrive, surviving restarts through
their checkpoints."""
