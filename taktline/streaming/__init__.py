"""Structured Streaming jobs that keep tables up to date from the operation and defect feeds."""
