"""Readers and writers for record logs, document indexes and versioned tables."""
