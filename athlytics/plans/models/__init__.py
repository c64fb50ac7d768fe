"""Models trained on historical silver data."""
