"""Ready-to-run queries over a folder of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Where the result can be
expressed in plain SQL, a ``*_SQL`` constant next to the query holds the DuckDB reference
implementation that the tests compare it against.
"""
