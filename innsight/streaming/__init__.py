"""Structured Streaming jobs: the weather log decoded into a table, matched to
hotels as readings arrive, and booking export files upserted batch by batch.
All run with a checkpoint, so a stopped query resumes without losing or repeating
input; ``trigger(availableNow=True)`` processes what is there and stops."""
