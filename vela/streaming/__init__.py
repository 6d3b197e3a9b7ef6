"""Structured Streaming jobs: continuous ingest, counts, alerts and scoring of arriving examples."""
