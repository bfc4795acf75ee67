"""Scalable query patterns: checkpointing, lookup joins, global numbering and tree aggregation."""
