"""Column expressions: key parsing, text cleaning, status vocabulary and subtype rules."""
