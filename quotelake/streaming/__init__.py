"""Structured Streaming jobs: Silver loads, file quality, landing and extraction status."""
