"""Structured Streaming jobs that incrementally update the shop's tables.

Late events must never be dropped, so watermarks cannot be used to bound a state store. State lives
in the target table instead, and each micro-batch is merged in by an idempotent batch operator.
On restart, Spark replays the uncommitted batch without data loss or double counting.
"""
