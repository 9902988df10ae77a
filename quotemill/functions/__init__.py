"""Spark SQL expression builders.

Every builder takes SQL expression strings (such as a column name) and returns a SQL string, so
builders can be nested and used in ``selectExpr``, ``where`` and ``spark.sql``.
Each expression is sent to the JVM in a single call, and none of them uses a Python UDF.
"""
