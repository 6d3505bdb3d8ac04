"""Structured Streaming jobs over arriving sales files.

Every job reads arriving feed files (see :func:`tillroll.plans.landing.feed_stream`)
and keeps its results in Parquet folders with exactly-once updates: Spark's
checkpoint tracks which files each micro-batch holds, and every batch's
writes are idempotent, so a replayed batch after a stop leaves the same
output as a clean run.
"""
