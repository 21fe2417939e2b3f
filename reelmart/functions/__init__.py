"""Column expressions for text, dates, platforms and CSV fields."""
