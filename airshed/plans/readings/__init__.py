"""County-day rollups and data quality checks for the readings."""
