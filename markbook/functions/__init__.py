"""Column expressions: money, calendar days, day masks and JSON fields."""
