"""Structured Streaming jobs over the landing zone: the stations table kept current as records
land, and stations first seen per month. Both keep only per-station aggregate state and write
per-micro-batch changes idempotently, so stops, restarts and replays leave results unchanged."""
