"""Column expressions for converting days, parsing catalog fields and CSV text, and computing ratios."""
