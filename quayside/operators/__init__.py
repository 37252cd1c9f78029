"""Generic DataFrame operators: ranking and deduplication, routing, checks and profiles."""
