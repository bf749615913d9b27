"""Structured Streaming jobs for incremental cleaning, loading and reporting.

Inspection records can arrive months late and must still be counted, so no job uses a watermark.
Results are independent of batch boundaries, arrival order and job restarts.
"""
