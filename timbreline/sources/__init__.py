"""Readers and writers for input snapshots, stored tables, JSON Lines, the search log and SQL databases."""
