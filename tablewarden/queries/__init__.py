"""Predefined queries over a folder of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that modify data work on
a copy in the session's scratch folder and never write to ``data_dir``. Where the result can be
expressed in SQL, a ``*_SQL`` constant next to the query holds the DuckDB equivalent, and the
tests compare the two.
"""
