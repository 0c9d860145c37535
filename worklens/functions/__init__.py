"""Column expressions: time slices, raw-text conversions, row canonicalisation."""
