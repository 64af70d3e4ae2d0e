"""Structured Streaming jobs that incrementally update stored tables as exports arrive.

No job uses a watermark: hours can be entered months late and must still count, so late data is never dropped.
"""
