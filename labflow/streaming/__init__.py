"""Structured Streaming jobs for arriving results, corrections and CSV lines."""
