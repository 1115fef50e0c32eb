"""Structured Streaming jobs over message topics.

Every job returns its ``StreamingQuery``; the caller decides how long to run
it. Sinks are idempotent per micro-batch: a replayed batch rewrites its own
output instead of adding to it.
"""
