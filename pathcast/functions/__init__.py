"""Column expressions: text parsing, calendar fields and report units."""
