"""Column expressions for geometry, timestamps, numbers and row-level report validation."""
