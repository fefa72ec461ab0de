"""Structured Streaming jobs: continuous journal ingest and continuously revised booked tax."""
