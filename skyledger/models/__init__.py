"""Models trained on the daily time series."""
