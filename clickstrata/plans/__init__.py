"""Batch jobs that write to a data lake.

Each job is a function that takes DataFrames and a lake. A companion entry point takes
`(spark, data_dir)`, runs the job on that directory using a fresh lake and returns the result.
"""
