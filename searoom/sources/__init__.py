"""I/O for input tables, CSV files, result files, stored tables and scratch space."""
