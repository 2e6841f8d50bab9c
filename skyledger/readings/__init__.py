"""Validation, station enrichment and reporting for raw readings."""
