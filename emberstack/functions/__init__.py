"""Column expressions: label parsing, unit text, species names, geodesy."""
