"""Test helpers: small input datasets, assertions, and pure-Python reference implementations of the jobs."""
