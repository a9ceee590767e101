"""Structured Streaming jobs that incrementally update stored tables.

Jobs in `jobs` accept out-of-order and arbitrarily late rows, so they have no watermark and keep
their aggregates and seen IDs in a `Store`. Jobs in `timed_jobs` use event time and keep pending
state in Spark's state store. In both cases, each micro-batch is committed to a `Store` exactly once.
"""
