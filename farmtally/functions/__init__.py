"""Column expressions for quantities, periods and text."""
