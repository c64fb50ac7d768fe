"""Gold layer: per-reading effort metrics and leaderboards."""
