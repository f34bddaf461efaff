"""Column expressions: time arithmetic, field parsing and hashing."""
