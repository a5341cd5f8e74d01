"""Read-only checks and statistics over uploads, topics and the results table."""
