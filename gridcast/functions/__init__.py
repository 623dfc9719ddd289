"""Column expressions: time parsing and calendar parts, validation checks, error terms."""
