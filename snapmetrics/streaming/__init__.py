"""Counts maintained from event streams with Structured Streaming.

Every job reads its tables as file streams, keeps its state in the checkpoint folder
(so a restart neither loses nor double counts rows), accepts rows in any order
(there is no watermark, so no row is ever too late) and maintains counts exactly once.
Maintained rows are read from the state in the checkpoint, append-only logs from Spark's
file sink.
"""
