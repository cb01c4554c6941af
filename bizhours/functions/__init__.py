"""Column expressions for opening hours, JSON values, timestamps, text and geometry."""
