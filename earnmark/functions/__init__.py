"""Scalar functions built as Spark SQL expressions, so they run entirely in the JVM.

Each function takes a SQL string, usually a column name, and returns one for ``selectExpr``.
"""
