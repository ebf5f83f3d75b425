"""Column expressions that clean and compare scalar values."""
