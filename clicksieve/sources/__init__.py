"""Input sources: stored tables, log folders, topics, and tables replayed as streams."""
