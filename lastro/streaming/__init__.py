"""Structured Streaming jobs.

Corrections arrive months late and must still be processed, so no job uses a watermark. Each job stores its
checkpoint alongside its output tables and resumes from it when restarted with the same ``output``.
"""
