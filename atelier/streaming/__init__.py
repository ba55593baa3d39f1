"""Structured Streaming jobs: incremental Bronze ingest, live epoch losses, early-stop alerts, request counts."""
