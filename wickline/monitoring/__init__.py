"""Data quality reports on missing, late, rejected, stale and anomalous records."""
