"""Structured Streaming jobs over the review feed.

Each job reads review files as they land in a folder, keeps its running
state in Spark's checkpointed state store or in an idempotent per-batch
log, and can be stopped and restarted from its checkpoint without losing
or double-counting rows.
"""
