"""The star schema and the analytical questions, as DataFrame transforms."""
