"""Data quality checks for the feed, API polling, the raw stage and the warehouse."""
