"""Column expressions for parsing feed text and applying baseball rules."""
