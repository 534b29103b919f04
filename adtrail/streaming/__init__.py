"""Structured Streaming versions of the incremental jobs.

Sources are landing folders of Parquet files (event shards, ad export
chunks) read with declared schemas. Every query keeps its progress in a
checkpoint folder; results are either appended by Spark's exactly-once
file sink or merged from per-batch partial results, so a stop and restart at
any point gives the same final table, whatever order the files land in.
"""
