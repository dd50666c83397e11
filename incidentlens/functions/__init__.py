"""Column expressions: truncation, percentages, CSV field splitting, label normalisation."""
