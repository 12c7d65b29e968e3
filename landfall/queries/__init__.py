"""Preconfigured job runs: each takes a SparkSession and a directory of tables, and returns a DataFrame.

Queries write any output to a new directory under `spark.checkpoint.dir`. Each module has a companion
`_sql` module that independently computes the same results in DuckDB SQL for the tests.
"""
