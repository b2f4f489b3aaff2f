"""Column expressions: UTC time arithmetic and strict parsers for numbers, CSV and JSON."""
