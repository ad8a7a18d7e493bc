"""Streaming jobs. Each `start_*` function resumes from its checkpoint in the lake.

Most of these jobs accept arbitrarily late clicks, so a watermark could never evict their state.
Aggregates are kept in their output table and previously seen events in Spark's state store, so a
batch touches only the data it changes. Each job has a companion function taking `(spark, data_dir)`
that runs it on a data directory's log in a fresh lake and returns the result.
"""
