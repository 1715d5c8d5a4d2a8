"""Structured Streaming jobs. Each stores its checkpoint and output in one folder, and resumes from there.

No job uses a watermark: late records always count towards their client and date.
"""
