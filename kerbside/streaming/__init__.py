"""Structured Streaming jobs.

Trips can arrive weeks late and corrections months late, and all of them must be processed. A
watermark would drop them, and without one Spark's state store would grow unbounded. These jobs
therefore keep state in persisted tables: each micro-batch reads only the affected day partitions
and commits under its batch ID, which makes replay after a restart idempotent.

Each ``start_*`` function takes streaming DataFrames and a directory and returns the running query.
Each ``stream_*`` function runs one of them over all available data in the input tables. It can
resume only if given an ``output_dir``; otherwise each call starts from scratch.
"""
