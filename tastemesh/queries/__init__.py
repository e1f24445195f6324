"""Built-in queries over a data directory, each a function of ``(spark, data_dir)``.

The directory holds the Parquet tables listed in ``sources.tables``. Queries that also write data
take an ``output`` directory, which defaults to a new one under the shared directory.
Each ``*_sql`` module holds the DuckDB reference SQL that its sibling module is tested against.
"""
