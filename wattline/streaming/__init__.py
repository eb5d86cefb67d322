"""Structured Streaming jobs over meter message envelopes."""
