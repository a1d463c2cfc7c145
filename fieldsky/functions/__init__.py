"""Column expressions for parsing, time zone conversion, geometry and physical formulas."""
