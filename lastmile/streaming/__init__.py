"""Structured Streaming versions of the live dashboards.

Sheets are read as file streams from their landing folder; every row is
cleaned exactly as in Silver, aggregated in Spark's state store, and the
complete result is rewritten per micro-batch.  Progress lives in a
checkpoint folder on shared storage, so a restart resumes where it stopped
and never counts a file twice.  No watermark is set: late rows are always
counted, and state is bounded by the number of keys (days, plates, reasons).
"""
