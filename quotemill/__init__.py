"""Price and macro time-series analytics on Apache Spark.

``sources`` reads landed files and manages tables, ``functions`` builds column expressions,
``operators`` provides DataFrame transformations, ``plans`` and ``streaming`` contain the batch and
incremental jobs, and ``queries`` runs individual reports over a directory of input tables.
"""

__version__ = "0.1.0"
