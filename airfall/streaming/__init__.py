"""Structured Streaming jobs: folder-landing file ingest and the accident-report topic."""
