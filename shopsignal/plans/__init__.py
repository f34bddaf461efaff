"""The shop's jobs and reports, one package per domain.

Functions that take ``(spark, data_dir)`` run on the tables in that directory and return the result. Streaming jobs
also have a ``run_*`` function that takes a ``Job`` and any input streams. The ``.sql`` file of the same
name defines the equivalent result in plain SQL.
"""
