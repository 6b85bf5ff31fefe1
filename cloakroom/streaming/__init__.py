"""Structured Streaming versions of the jobs.

None uses a watermark, because deduplication and late data handling have no time limit.
"""
