"""Readers and writers for queue deliveries, versioned tables, JSON Lines and CSV."""
