"""Predefined queries over a directory of Parquet extracts, each a function of ``(spark, data_dir)``.

Queries compose sources, operators and plans. Those that write tables use a new warehouse under
``spark.checkpoint.dir``. Each ``*_sql`` module provides DuckDB reference SQL for the corresponding query module,
and the tests compare their results.
"""
