"""Column helpers for text and dates, all native Spark expressions."""
