"""Structured Streaming jobs that update tables incrementally and recover after restarts.

Late data is never dropped, so no job sets a watermark and state never expires.
"""
