"""Array code that runs inside tasks, on one bounded batch of rows at a time."""
