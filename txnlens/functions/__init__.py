"""Column expressions shared by the operators: calendar parts, risk points, statistics."""
