"""Column expressions: status, ages, dates and text keys."""
