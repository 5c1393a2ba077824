"""Structured Streaming jobs.

Each job turns a streaming DataFrame into a ``DataStreamWriter``, which :mod:`feedworks.streaming.running` starts. No
job uses a watermark, because late data must never be dropped.
"""
