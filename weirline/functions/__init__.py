"""Column expressions for timestamps, JSON values, message headers and column names."""
