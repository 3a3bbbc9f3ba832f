"""Joins stop summaries to classifications on car number and exports the result."""
