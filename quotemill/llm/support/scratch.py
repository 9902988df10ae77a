"""Materialise intermediate tables in shared storage so that they survive executor loss."""

from __future__ import annotations

from contextlib import ExitStack
from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from quotemill.session import new_scratch_dir

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back.

    The upstream shuffle files are not needed after the write, so they are removed immediately
    instead of at garbage collection, unless the session already configures shuffle cleanup.
    """
    spark = df.sparkSession
    with ExitStack() as stack:
        if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
            stack.callback(spark.conf.unset, _SHUFFLE_CLEANUP_SETTING)
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class ScratchDirectory:
    """A new folder under ``spark.checkpoint.dir`` for the tables that cut a job's lineage.

    As a context manager it removes that folder, and nothing else, on the way out. Tables that a
    returned DataFrame still reads belong in a ``Scratch`` that is not used that way.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_dir(spark)
        self._numbers = count(1)

    def new_path(self, name: str) -> str:
        """Return a new, unique path in the directory."""
        return f"{self._folder}/{next(self._numbers):03}-{name}"

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Materialise ``df`` as Parquet and return a DataFrame that reads the stored table."""
        return write_table(df, self.new_path(name))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
