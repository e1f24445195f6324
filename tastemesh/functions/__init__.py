"""Column expressions: parsing, hashing, correlation and vector arithmetic."""
