"""Read landed data into typed DataFrames and persist results."""
