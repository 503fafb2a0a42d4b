"""Structured Streaming versions of the jobs.

Late rows are never dropped, so there are no watermarks and state is kept on disk. Each micro-batch commits its changes
and its batch ID in a single store run, so reprocessing a batch after a restart is idempotent.
"""
