"""Table storage for jobs, backed by immutable Parquet directories.

Overwriting a Parquet directory deletes the old table before the new one exists, and cannot be
done while reading it. Each write therefore goes to a new numbered subdirectory of the table, and
is committed once Spark writes its ``_SUCCESS`` marker. A job can fail at any point and leave every
table consistent. This module never deletes data; ``superseded`` lists directories safe to expire.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotemill.functions.expressions import column_map
from quotemill.operators.ranking import get_latest_rows
from quotemill.schemas import CORE_MEASURE_COLUMNS
from quotemill.session import new_scratch_dir
from quotemill.sources.filesystem import glob, qualify_path
from quotemill.sources.streams import create_file, create_folder

# A month partition, or an unpartitioned table, is compacted once it has more parts than this.
PARTS_BEFORE_FOLDING = 24

MONTH_PARTITION_COLUMN = "month_no"

# Parquet v2 pages use delta encoding for dates, timestamps and similar strings.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_WRITE_PATH_PATTERN = re.compile(
    rf"(.*/([0-9]{{8}})-(full|part|fold)-([\w.-]+?))(?:/_SUCCESS|/{MONTH_PARTITION_COLUMN}=([0-9]+))?"
)


def month_number(day: str) -> str:
    """Return a SQL expression for a date's month partition, such as 201503 for March 2015."""
    return f"(year({day}) * 100 + month({day}))"


@dataclass(frozen=True)
class Table:
    """A table in a warehouse layer. ``key`` enables upserts; ``schema`` is inferred if omitted.

    ``by_month_of`` names a non-null date column in the key that partitions the table by month. A
    ``followed`` table is a streaming source: its committed writes get notification files and are
    never compacted.
    """

    layer: str
    name: str
    key: tuple[str, ...] = ()
    schema: str | None = None
    by_month_of: str | None = None
    followed: bool = False


class _TableWrite(NamedTuple):
    path: str
    number: str
    kind: str
    tag: str
    month: str | None

    @property
    def folder(self) -> str:
        return (
            f"{self.path}/{MONTH_PARTITION_COLUMN}={self.month}"
            if self.month
            else self.path
        )


def _validate_tag(tag: str | None) -> None:
    if tag is not None and not re.fullmatch(r"[\w.-]+", tag):
        raise ValueError(f"a tag must be fit for a folder name, unlike {tag!r}")


def get_write_options(rows: DataFrame) -> dict[str, bool | str]:
    """Return Parquet options that skip dictionary encoding, which is wasted on high-cardinality measures."""
    double_columns = [name for name, dtype in rows.dtypes if dtype == "double"]
    raw_measure_columns = [
        name
        for name, dtype in rows.dtypes
        if dtype == "string" and name in CORE_MEASURE_COLUMNS
    ]
    return {
        **COMPACT_PARQUET_OPTIONS,
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
        **{
            f"parquet.enable.dictionary#{name}": False
            for name in double_columns + raw_measure_columns
        },
    }


class Warehouse:
    """Reads and writes the tables under one root directory. Each table allows a single writer.

    Each write returns its rows read back from storage, which truncates their lineage. A write
    whose ``tag`` is already committed is skipped, which makes batch replays idempotent.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        """Open the warehouse at ``root``, or a new one in the shared scratch directory."""
        self.spark = spark
        self.root = (root or new_scratch_dir(spark)).rstrip("/")
        self._schemas: dict[Table, StructType] = {}

    def folder(self, table: Table) -> str:
        """Return the directory that contains all of the table's writes."""
        return f"{self.root}/{table.layer}/{table.name}"

    def exists(self, table: Table) -> bool:
        """Return whether the table has any committed write."""
        return bool(self._finished(table))

    def tags(self, table: Table) -> list[str]:
        """Return the tags of the table's committed appends, oldest first."""
        return [write.tag for write in self._finished(table) if write.kind == "part"]

    def replace(self, table: Table, rows: DataFrame, regroup: bool = True) -> DataFrame:
        """Create the table, or replace all of its rows.

        If ``regroup`` is false, rows are not shuffled by month: each task writes the months it has.
        """
        return self._write(table, rows, "full", None, regroup)

    def append(
        self, table: Table, rows: DataFrame, tag: str | None = None
    ) -> DataFrame:
        """Append rows to the table, creating it if needed."""
        self._schemas[table] = rows.schema
        _validate_tag(tag)
        if tag in (committed_tags := self.tags(table)):
            return self.read_tagged(table, [tag])
        if len(committed_tags) >= PARTS_BEFORE_FOLDING and not table.followed:
            self._fold(table)
        return self._write(table, rows, "part", tag)

    def upsert(
        self, table: Table, rows: DataFrame, tag: str | None = None
    ) -> DataFrame:
        """Upsert rows by the table's key. Only the given rows are written (merge-on-read)."""
        if not table.key:
            raise ValueError(f"{table.name} has no key to upsert by")
        return self.append(table, rows, tag)

    def replace_months(
        self, table: Table, rows: DataFrame, tag: str | None = None
    ) -> DataFrame:
        """Overwrite the months present in ``rows``, which should be pre-partitioned by month."""
        if not table.by_month_of:
            raise ValueError(f"{table.name} is not kept by month")
        _validate_tag(tag)
        if (committed_df := self.replaced_months(table, tag)) is not None:
            return committed_df
        return self._write(table, rows, "fold", tag, False)

    def replaced_months(self, table: Table, tag: str | None) -> DataFrame | None:
        """Return the rows ``replace_months`` wrote under ``tag``, or ``None`` if not committed."""
        paths = [
            w.path for w in self._finished(table) if (w.kind, w.tag) == ("fold", tag)
        ]
        return self._scan(table, paths) if paths else None

    def read(self, table: Table, matching: DataFrame | None = None) -> DataFrame:
        """Read the table's current snapshot, optionally semi-joined with ``matching``.

        If ``matching`` has a ``month_no`` column, other month partitions are pruned. Later writes
        do not affect the result. A table with a declared schema is empty until its first write.
        """
        return self._merged(table, self._current_in(table, matching), matching)

    def read_months(self, table: Table, months: DataFrame) -> DataFrame:
        """Read the partitions listed in ``months.month_no``, using pruning instead of a join."""
        if not table.by_month_of:
            raise ValueError(f"{table.name} is not kept by month")
        return self._merged(
            table, self._current_in(table, months.select(MONTH_PARTITION_COLUMN))
        )

    def read_tagged(self, table: Table, tags: Collection[str]) -> DataFrame:
        """Read the rows added by the committed appends with the given tags."""
        return self._scan(
            table, [part.folder for part in self._parts(table) if part.tag in tags]
        )

    def announce(self, table: Table) -> str:
        """Ensure each committed append has a notification file with its tag; return the directory.

        Streams watch this directory because the table directory also contains uncommitted writes.
        """
        notification_dir = qualify_path(
            self.spark, f"{self.root}/announcements/{table.layer}/{table.name}"
        )
        create_folder(notification_dir)
        existing_names = {
            path.rpartition("/")[2]
            for path in glob(self.spark, f"{notification_dir}/*")
        }
        for tag in self.tags(table):
            if f"write-{tag}" not in existing_names:
                with create_file(
                    f"{notification_dir}/write-{tag}"
                ) as notification_file:
                    notification_file.write(tag.encode())
        return notification_dir

    def superseded(self, table: Table) -> list[str]:
        """List the directories, committed or not, made obsolete by an overwrite or compaction."""
        active_parts = {part for parts in self._current(table) for part in parts}
        active_paths = {part.path for part in active_parts}
        last_rewrite = max(
            (w.number for w in self._finished(table) if w.kind != "part"), default=""
        )
        older_writes = (w for w in self._listed(table, "*") if w.number < last_rewrite)
        stale_partitions = (
            p
            for p in self._parts(table)
            if p.path in active_paths and p not in active_parts
        )
        return sorted(
            stale.folder
            for stale in [
                *stale_partitions,
                *(w for w in older_writes if w.path not in active_paths),
            ]
        )

    def _listed(self, table: Table, pattern: str) -> list[_TableWrite]:
        matches = map(
            _WRITE_PATH_PATTERN.fullmatch,
            glob(self.spark, f"{self.folder(table)}/{pattern}"),
        )
        return [_TableWrite(*match.groups()) for match in matches if match]

    def _finished(self, table: Table) -> list[_TableWrite]:
        return self._listed(table, "*/_SUCCESS")

    def _parts(self, table: Table) -> list[_TableWrite]:
        """List the Parquet data directories of committed writes, oldest first."""
        writes = self._finished(table)
        if not table.by_month_of:
            return writes
        committed_paths = {write.path for write in writes}
        return [
            part
            for part in self._listed(table, f"*/{MONTH_PARTITION_COLUMN}=*")
            if part.path in committed_paths
        ]

    def _current(self, table: Table) -> list[list[_TableWrite]]:
        """Return the active parts, oldest first, grouped by month (one group if unpartitioned)."""
        last_full_write = max(
            (w.number for w in self._finished(table) if w.kind == "full"), default=""
        )
        parts_by_month: dict[str | None, list[_TableWrite]] = defaultdict(list)
        for part in self._parts(table):
            if part.number >= last_full_write:
                earlier_parts = (
                    parts_by_month[part.month] if part.kind == "part" else []
                )
                parts_by_month[part.month] = [*earlier_parts, part]
        return [*parts_by_month.values()]

    def _current_in(
        self, table: Table, matching: DataFrame | None
    ) -> list[list[_TableWrite]]:
        """Return ``_current``, pruned to the months in ``matching`` if it has a month column."""
        partitions = self._current(table)
        if not partitions and not table.schema:
            raise FileNotFoundError(f"nothing has been written to {self.folder(table)}")
        if (
            partitions
            and table.by_month_of
            and matching is not None
            and MONTH_PARTITION_COLUMN in matching.columns
        ):
            months = {
                str(month)
                for (month,) in matching.select(MONTH_PARTITION_COLUMN)
                .distinct()
                .collect()
            }
            partitions = [parts for parts in partitions if parts[0].month in months]
        return partitions

    def _merged(
        self,
        table: Table,
        partitions: list[list[_TableWrite]],
        matching: DataFrame | None = None,
    ) -> DataFrame:
        def filter_matching(df: DataFrame) -> DataFrame:
            if matching is None:
                return df
            partition_exprs = (
                {MONTH_PARTITION_COLUMN: month_number(table.by_month_of)}
                if table.by_month_of
                else {}
            )
            matched_df = df.withColumns(column_map(**partition_exprs)).join(
                matching, matching.columns, "semi"
            )
            return matched_df.select(*df.columns)

        base_paths = [base.folder for base, *_ in partitions]
        delta_paths = [part.folder for _, *deltas in partitions for part in deltas]
        if not table.key or not delta_paths:
            return filter_matching(self._scan(table, base_paths + delta_paths))
        key_columns = list(table.key)
        delta_df = self._scan(table, delta_paths)
        latest_df = filter_matching(
            delta_df.selectExpr("*", "_metadata.file_path AS _turn")
        )
        if any(len(parts) > 2 for parts in partitions):
            latest_df = get_latest_rows(latest_df, key_columns, ["_turn"])
        unchanged_df = filter_matching(self._scan(table, base_paths)).join(
            delta_df.select(*key_columns), key_columns, "left_anti"
        )
        return unchanged_df.unionByName(latest_df.drop("_turn"))

    def _fold(self, table: Table) -> None:
        partitions_to_compact = [
            parts for parts in self._current(table) if len(parts) > PARTS_BEFORE_FOLDING
        ]
        if partitions_to_compact:
            self._write(
                table,
                self._merged(table, partitions_to_compact).hint("rebalance"),
                "fold",
                None,
            )

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        schema = table.schema or self._schemas.get(table)
        reader = self.spark.read.option("recursiveFileLookup", True)
        df = (reader.schema(schema) if schema else reader).parquet(*paths)
        return df if paths else df.limit(0)

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        kind: str,
        tag: str | None,
        regroup: bool = True,
    ) -> DataFrame:
        self._schemas[table] = rows.schema
        write_number = (
            max((int(write.number) for write in self._listed(table, "*")), default=0)
            + 1
        )
        path = (
            f"{self.folder(table)}/{write_number:08d}-{kind}-{tag or uuid.uuid4().hex}"
        )
        writer = rows.write
        if table.by_month_of:
            with_month_df = rows.withColumns(
                column_map(**{MONTH_PARTITION_COLUMN: month_number(table.by_month_of)})
            )
            writer = (
                with_month_df.hint("rebalance", MONTH_PARTITION_COLUMN)
                if regroup
                else with_month_df
            ).write.partitionBy(MONTH_PARTITION_COLUMN)
        writer.options(**get_write_options(rows)).parquet(path)
        if table.followed:
            self.announce(table)
        return self._scan(table, [path])


def publish(name: str, rows: DataFrame) -> DataFrame:
    """Register ``rows`` as the temporary view ``name`` and return the DataFrame."""
    rows.createOrReplaceTempView(name)
    return rows
