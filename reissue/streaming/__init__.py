"""Structured Streaming versions of the loads and models.

Every pull restates the full history, so late data is always accepted and none of these jobs uses a watermark.
"""
