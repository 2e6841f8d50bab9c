"""Analyses of each station's cleaned daily time series."""
