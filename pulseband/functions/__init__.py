"""Column expressions for 15-minute time bucketing, exact rounding, IQR bands and alert formatting."""
