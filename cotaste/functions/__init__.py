"""Column expressions: field parsing, hashing, rating rules and vector arithmetic."""
