"""Read-only reports on the lake's layers.

Each report is a function that takes DataFrames, so it runs on any lake's tables. A companion
entry point takes `(spark, data_dir)` and runs the report against a data directory.
"""
