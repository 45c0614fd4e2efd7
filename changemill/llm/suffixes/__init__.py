"""Executor-side code for ``changemill.llm.substrings``: passage routing and per-shard suffix sorting."""
