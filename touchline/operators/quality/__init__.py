"""Data quality checks, their summary report, and source data profiling."""
