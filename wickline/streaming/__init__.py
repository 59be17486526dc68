"""Structured Streaming jobs. Each builder returns a `StreamJob`, which is run separately."""
