"""Data quality jobs that report missing feed data and rows that the load drops or duplicates."""
