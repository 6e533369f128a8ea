"""Structured Streaming jobs: product fact, hourly counts, envelope ingest, segment KPIs."""
