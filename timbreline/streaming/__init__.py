"""Structured Streaming jobs that incrementally update stored tables from listings and search responses.

No job drops late data or depends on arrival order or micro-batch boundaries. Each job keeps its
checkpoint in its target store and resumes from that checkpoint on restart.
"""
