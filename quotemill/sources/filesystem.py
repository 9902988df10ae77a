"""File listing through the Hadoop FileSystem API, which supports any URI Spark can read."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with the scheme and host Spark resolves it to, so all tasks agree on them."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern, fetched from the JVM as a single string."""
    jvm = spark._jvm
    hadoop_path = getattr(jvm, "org.apache.hadoop.fs.Path")(pattern)
    statuses = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(
        hadoop_path
    )
    if not statuses:
        return []
    paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    path_seq = getattr(jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        paths
    )
    return sorted(path_seq.mkString("\0").split("\0"))


def new_files_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Return a stream reader that picks up all unprocessed files, including in subdirectories.

    Overrides ``maxFileAge`` because by default Spark silently skips a new file that is over a week
    older than the newest it has seen, such as one restored from an archive.
    """
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
