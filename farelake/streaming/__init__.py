"""Incremental jobs built on Structured Streaming.

Rows may arrive out of order and days late. Late data must not be dropped, so no stream uses a watermark.
Each job starts a streaming query and returns it. Progress is checkpointed in its ``state`` directory, so
a stream restarted with the same directory resumes where it stopped.
"""
