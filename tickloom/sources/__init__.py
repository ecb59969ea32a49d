"""Data sources: stored tables, topics, replays and the landing zone."""
