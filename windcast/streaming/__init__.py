"""Structured Streaming jobs: incremental forecast ingest, market revision upserts, zone scoring."""
