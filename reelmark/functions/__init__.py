"""Column expressions for text cleaning, tag bitmasks, rating formulas and vector validation."""
