"""Structured Streaming jobs: bronze landing, live make statistics, request scoring."""
