"""Column expressions: minute arithmetic, text cleanup, code roles and percentages."""
