"""Column-level data quality checks and source-to-mart reconciliations."""
