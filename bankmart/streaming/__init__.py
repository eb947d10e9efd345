"""Tables maintained by Structured Streaming queries.

Corrections and fraud labels can arrive months late and must still be applied, so no query uses a watermark.
Results are independent of arrival order, micro-batch boundaries and restarts.
"""
