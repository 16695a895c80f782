"""Streaming jobs that incrementally update output tables as input files arrive.

Each job processes the files added since its last run, then stops and returns the stored result.
With `poll_seconds` it runs continuously instead, and `files_per_batch` caps the micro-batch size.
Use the same `out_dir` for every run of a job, since it holds the job's checkpoint and tables.

Changes can arrive weeks late and must still be counted, so there is no watermark. Simple counts use
Spark's state store. Jobs that retract earlier counts need the previous rows and store them as
key-sorted Parquet: each batch reads the pages for its affected keys and appends the updated rows.
"""
