"""Structured Streaming jobs that keep the current state and the reports up to date."""
