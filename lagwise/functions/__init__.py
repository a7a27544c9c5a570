"""Column expressions: numbers, statistics, dates and text."""
