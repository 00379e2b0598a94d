"""Structured Streaming jobs that clean, score and monitor incoming data."""
