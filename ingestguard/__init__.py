"""ingestguard: load, ingest and validate data with Spark.

The library moves records from relational tables, JSON APIs and message
topics into warehouse and wide-column tables, and checks that they arrived:
row-count reconciliation after full and incremental loads, duplicate keys,
empty cells and topic bookkeeping.  Every operator is a plain function over
DataFrames, so it runs the same on a laptop and on a large cluster, and
every check returns its findings as a DataFrame that can be stored, queried
or used to fail a pipeline.
"""

__version__ = "0.1.0"
