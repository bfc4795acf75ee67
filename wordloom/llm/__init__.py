"""Operators that turn a raw crawl into packed training sequences.

All operators apply the rules of ``rows.deduplicate_by_id`` to their input and ignore extra
columns. Nothing else in the library depends on this subpackage.
"""
