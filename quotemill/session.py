"""Spark session configuration, shared scratch directories and concurrent actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import Any

from pyspark import SparkContext, SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Steps and batches generate similar code; these two settings improve codegen cache reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Reduce the overhead of re-explaining the plan after every stage and capturing call sites.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Listing a table's month partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}

_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_package_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("quotemill")
    builder = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def new_scratch_dir(spark: SparkSession) -> str:
    """Name a fresh folder that every executor can reach, under ``spark.checkpoint.dir``.

    Only a local session may fall back to a temporary folder: on a cluster that folder would
    exist on one machine and vanish with it.
    """
    context = spark.sparkContext
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not base_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = _create_local_temp_dir()
    return f"{base_dir.rstrip('/')}/quotemill-{uuid.uuid4().hex}"


@cache
def _create_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="quotemill-")


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per context, so they don't need it installed."""
    context = spark.sparkContext
    package_dir = Path(__file__).parent
    with _package_lock:
        # If the package is not a directory, it came from an archive that Spark already distributes.
        if context in _contexts_with_package or not package_dir.is_dir():
            return
        archive_path = Path(
            SparkFiles.getRootDirectory(), uuid.uuid4().hex, "quotemill-tasks.zip"
        )
        archive_path.parent.mkdir()
        with zipfile.ZipFile(archive_path, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        context.addPyFile(str(archive_path))
        _contexts_with_package.add(context)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the block. Lineage is kept, so lost partitions can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so stragglers don't leave the cluster idle.

    Returns the results in order. Waits for all actions before raising the first failure.
    """
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
