"""Column expressions: payload parsing, number printing and line protocol."""
