"""Column expressions for string parsing, UTC time, exact monetary arithmetic and distances."""
