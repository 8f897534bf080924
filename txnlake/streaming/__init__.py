"""Structured Streaming jobs: envelope consumers, live aggregates and merges.

Every query owns its checkpoint folder, appends to its own table and is
started and stopped by the job that made it; other queries in the session
are left alone.
"""
