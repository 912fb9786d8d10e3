"""Structured Streaming jobs: exactly-once ingest of the score log, running
confusion counts and binned ROC areas, and streaming survey scoring."""
