"""Structured Streaming jobs that keep persisted tables up to date, handling out-of-order and arbitrarily late data."""
