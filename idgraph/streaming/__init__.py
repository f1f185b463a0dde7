"""Structured Streaming jobs over the change feed and the memberships.

Each job reads a table as a file stream, keeps its result in a snapshot table
that is committed once per micro-batch, and restarts from its streaming
checkpoint.  The per-batch updates are idempotent, so a micro-batch replayed
after a failure leaves the same result.
"""
