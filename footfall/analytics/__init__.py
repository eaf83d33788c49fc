"""Analytics on the warehouse and its source events."""
