"""Readers for stored tables and for append-only logs in files or Kafka."""
