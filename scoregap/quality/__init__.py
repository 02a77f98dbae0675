"""Data quality checks for source data and stored layers: profiling, change detection and rejection reasons."""
