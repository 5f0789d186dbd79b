"""Product and price history derived from the monthly snapshots."""
