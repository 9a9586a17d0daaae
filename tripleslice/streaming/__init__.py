"""Structured Streaming jobs: line parse-and-filter, live merged dump, hourly change counts."""
