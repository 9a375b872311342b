"""Column expressions for numbers, timestamps and report text. All are independent of the session time zone."""
