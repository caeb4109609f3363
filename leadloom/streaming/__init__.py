"""Structured Streaming jobs that incrementally update stored tables.

No job uses a watermark: late data is never dropped, and results do not depend on micro-batch
boundaries.
"""
