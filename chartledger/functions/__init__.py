"""Column expressions for text, timestamps and movement statuses."""
