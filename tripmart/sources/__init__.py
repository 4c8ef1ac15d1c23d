"""Readers: stored tables, delivered CSV lines and files, URLs, seeds and JDBC."""
