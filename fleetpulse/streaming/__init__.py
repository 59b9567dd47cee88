"""Structured Streaming jobs over landed polls: history, live snapshot, throttled copy."""
