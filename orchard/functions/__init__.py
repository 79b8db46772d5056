"""Column expressions and row-level transforms (projection, widening, ranges, tokens)."""
