"""The silver layer: deduplicated, enriched events with capped heart rates, and dead letters for invalid readings."""
