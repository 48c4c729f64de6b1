"""Readers of stored tables and databases, and writers of reports, JSON Lines and versioned tables."""
