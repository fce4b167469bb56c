"""Structured Streaming jobs that update tables incrementally as play and charting files arrive.

Each call processes all available data and returns; calling it again with the same ``out_dir``
resumes from its checkpoint.

Plays and tags can be corrected weeks later, so a watermark cannot be used to drop late rows, and
executor state could never be evicted. The jobs therefore keep their state in Parquet tables and
read only the data affected by each micro-batch. Batch writes are idempotent, which together with
checkpointing gives exactly-once results.
"""
