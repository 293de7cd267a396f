"""Structured Streaming jobs: machine-state scoring and running quality counts."""
