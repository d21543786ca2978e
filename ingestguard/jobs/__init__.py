"""Runnable jobs: each takes a session and a folder of landed tables.

A job reads the tables it needs from the folder (one ``<name>.parquet`` per
table), runs the library's operators over all of their rows and returns the
result as a DataFrame.  Jobs that write put their tables under a fresh
folder of the session's shared work folder (``spark.checkpoint.dir``).
"""
