"""Data quality checks that report what the pipeline would otherwise silently repair, drop or impute."""
