"""Column expressions: parsing, flags, labels, rounding and clipping."""
