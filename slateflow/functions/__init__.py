"""Column-expression building blocks (no Python runs per row)."""
