"""Column expressions and header parsing used across the operators."""
