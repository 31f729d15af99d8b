"""Column expressions for text cleaning, category normalization, typed parsing and date arithmetic."""
