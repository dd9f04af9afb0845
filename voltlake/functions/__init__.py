"""Column expressions for text, numbers, timestamps, JSON and geospatial data."""
