"""Ratings and predictive models. Per-team data stays in DataFrames and is never collected to the driver."""
