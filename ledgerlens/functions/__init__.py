"""Column expressions: money, time, text, casts and JSON metadata."""
