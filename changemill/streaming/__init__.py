"""Structured Streaming jobs.

Each ``start_*`` function takes a lake and streaming DataFrames and returns the running query, which is
checkpointed in the lake. Changes may arrive days late and must still be processed, so no job drops rows by watermark.
"""
