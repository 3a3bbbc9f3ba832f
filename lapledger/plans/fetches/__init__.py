"""Identifies current, failed and pending fetches from the page and API request logs."""
