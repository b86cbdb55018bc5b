"""Data sinks: catalog tables, transactional stores and scratch storage."""
