"""Column expressions: time, JSON typing, metric arrays and names."""
