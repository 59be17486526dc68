"""Idempotent writers: retrying an interrupted write neither loses nor duplicates data."""
