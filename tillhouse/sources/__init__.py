"""Data sources and sinks: the landing zone, seed files, stored tables and scratch space."""
