"""Column functions: payload decoding, time arithmetic and ratios."""
