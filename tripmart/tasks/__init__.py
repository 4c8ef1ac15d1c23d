"""Runnable jobs: each takes a SparkSession and the folder of stored tables.

These are the entry points a scheduler or notebook calls.  Each reads the
stored tables it needs from ``tables_dir``, runs one job of the package and
returns its result as a DataFrame.  Jobs that write (lake months, catalog
tables, stream checkpoints) write under the session's shared checkpoint
folder, each run in a new database or folder of its own.
"""
