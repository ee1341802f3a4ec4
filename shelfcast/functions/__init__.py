"""Spark SQL expression builders.

Each function takes column names or SQL expressions and returns a SQL expression string. Strings
can be serialized with a fitted preprocessing pipeline, and allow dozens of derived columns to be
declared in a single `selectExpr`. Wrap a result in `pyspark.sql.functions.expr` to get a
`Column`.
"""
