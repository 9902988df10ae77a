"""Built-in queries. Each takes a SparkSession and the directory of input tables.

Each query computes its result from the raw tables and reads only the columns it needs. Queries
that write tables use a new warehouse in the session's shared working directory; to persist tables
across runs, use the jobs in ``quotemill.plans``. The ``sql`` directory contains equivalent
DuckDB SQL, which the tests use as a reference implementation.
"""
