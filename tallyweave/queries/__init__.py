"""Predefined queries over the standard tables (see ``sources.tables.SCHEMAS``).

Each query is a function ``(spark, data_dir) -> DataFrame`` that reads
``<data_dir>/<table>.parquet``. Any output is written to a new subdirectory of the shared
directory; call the underlying job or operator to use custom paths. Each module has a companion
``<module>_sql`` module with the DuckDB reference SQL that the tests use to verify exact results.
"""
