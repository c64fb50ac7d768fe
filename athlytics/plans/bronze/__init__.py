"""Bronze layer: raw topic messages and JSON lines, before any cleaning."""
