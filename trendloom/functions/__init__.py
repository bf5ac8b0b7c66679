"""Column expressions for raw field parsing, tags, text keys and metrics."""
