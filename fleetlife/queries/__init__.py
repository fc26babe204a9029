"""Predefined queries over a directory of fleet tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that write output also accept
`output_dir`, which defaults to a temporary folder in the cluster's checkpoint directory.

The `*_sql` modules provide equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
