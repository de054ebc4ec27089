"""Column expressions for row-level transformations that depend only on a single record."""
