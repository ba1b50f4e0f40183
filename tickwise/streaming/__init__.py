"""Structured Streaming jobs: metric streams, trailing-baseline refresh, alert states, raw landing."""
