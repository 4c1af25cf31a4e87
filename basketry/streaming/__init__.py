"""Structured Streaming jobs over invoice lines and scoring requests.

Inputs are folders of Parquet files that grow over time (a landing zone);
the file source remembers in its checkpoint which files it has processed,
so a stopped job resumes without loss or repeat.  Outputs are either the
exactly-once file sink or per-batch folders written by ``foreachBatch``
with overwrite, which makes a replayed batch idempotent.
"""
