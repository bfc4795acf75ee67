"""Structured Streaming versions of the batch jobs, for late, duplicate or out-of-order data."""
