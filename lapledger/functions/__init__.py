"""Column expressions that parse numbers, times, URLs, CSV, JSON and HTML. Invalid input yields null, not an error."""
