"""Column expressions: text parsing, map projections and binning."""
