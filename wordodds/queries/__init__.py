"""Built-in jobs that run on a folder of the Parquet tables described in `wordodds.sources.tables`.

Each job takes a SparkSession and that folder and returns a DataFrame. Jobs that write files also accept an ``output``
folder; by default they write to scratch space, which is available until the application ends.

Most jobs have a matching ``..._SQL`` constant: an equivalent DuckDB query that the tests use as the reference for the
job's result.
"""
