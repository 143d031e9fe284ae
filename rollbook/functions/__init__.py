"""Column expressions for dates, text and numbers, and their SQL names."""
