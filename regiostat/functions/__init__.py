"""Column functions: number parsing, text clean-up, rounding and formatting."""
