"""Read-only reports and audits.

Each report is a function that takes DataFrames, so it can run on both stored and raw tables. An
accompanying named query takes ``(spark, data_dir)`` and runs it on the tables in a data directory.
"""
