"""Structured Streaming jobs that incrementally update tables as data arrives.

The source revises points years after their event time, so lateness is unbounded and a watermark
could never evict state. State that grows with the number of points is therefore kept in
partitioned tables instead of the state store. Each batch reads and rewrites only affected shards.
"""
