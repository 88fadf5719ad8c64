"""Structured Streaming jobs with per-sensor state and idempotent sinks."""
