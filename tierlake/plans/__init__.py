"""Built-in queries, each a function of ``(spark, tables_dir)`` that returns a DataFrame.

Queries that write data create an isolated lake in the shared scratch directory, run the real job against it
and read back the result. Each group's companion ``*_sql`` module defines the equivalent queries in DuckDB SQL.
"""
