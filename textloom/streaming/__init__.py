"""Structured Streaming jobs: encoding and counting rows as they arrive."""
