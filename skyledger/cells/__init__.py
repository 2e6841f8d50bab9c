"""The cell table: versioned name and temperature cells, keyed by location and date."""
