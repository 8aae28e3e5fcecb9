"""Data sources: the match and catalogue services, JSON file directories, and input table snapshots."""
