"""Column expressions for timestamps, exact arithmetic, ordering and JSON."""
