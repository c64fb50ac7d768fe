"""Structured Streaming jobs.

Each job is a class that stores its checkpoint and outputs under one directory. `start(stream)` processes the
available data and then stops, which suits scheduled runs; `start(stream, every="10 seconds")` keeps running.
Both modes resume from the checkpoint, and replaying a micro-batch after a crash is idempotent.
"""
