"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quotemill import schemas
from quotemill.session import build_session
from quotemill.sources.inputs import create_dataframe

MONDAY = date(2015, 1, 5)
LOAD_TIME = datetime(2015, 6, 1, 12)


def start_session(work_dir: Path) -> SparkSession:
    """Start a local Spark session with its warehouse directory under ``work_dir``."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(work_dir / "catalog"),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def sample_folder(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``MONDAY``."""
    return MONDAY + timedelta(days=offset)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    return create_dataframe(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )


def make_raw_bar(trade_date: object, close: object, **others: object) -> dict:
    """Build a raw bar row with valid defaults, which ``others`` can override."""
    row = {
        "symbol": "GOLD",
        "trade_date": trade_date,
        "open_price": close,
        "high_price": 100_000,
        "low_price": 0.01,
        "close_price": close,
        "trade_volume": 100,
        "loaded_at": LOAD_TIME,
        "file_name": "a.csv",
        **others,
    }
    return {k: v if v is None or k == "loaded_at" else str(v) for k, v in row.items()}


def raw_bars(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a raw bars DataFrame from ``make_raw_bar`` rows."""
    return create_dataframe(spark, list(rows), schemas.RAW_BARS)


def closes(spark: SparkSession, **series: Iterable[float | None]) -> DataFrame:
    """Create close-only bars on consecutive days per symbol; ``None`` skips a day."""
    rows = [
        (symbol, day(offset), float(price))
        for symbol, prices in series.items()
        for offset, price in enumerate(prices)
        if price is not None
    ]
    return make_df(spark, "symbol STRING, trade_date DATE, close_price DOUBLE", rows)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = map(tuple, df.select(*(columns or ["*"])).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def evaluate_expression(
    spark: SparkSession, expression: str, schema: str, rows: Iterable[tuple]
) -> list:
    """Evaluate a SQL expression for each row and return the results in input order."""
    df = make_df(
        spark, f"place INT, {schema}", [(i, *row) for i, row in enumerate(rows)]
    )
    return [value for _, value in sorted(df.selectExpr("place", expression).collect())]


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in schemas.INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal schemas and rows, ignoring row order and comparing floats with a tolerance."""
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in table.schema] for table in tables
    )
    assert actual_schema == expected_schema
    assert tables[0].num_rows == tables[1].num_rows
    sort_columns = sorted(
        actual_schema, key=lambda column: pa.types.is_floating(column[1])
    )
    left, right = (
        t.sort_by([(name, "ascending") for name, _ in sort_columns]) for t in tables
    )
    for name, dtype in sort_columns:
        if pa.types.is_floating(dtype):
            assert (
                left[name].is_null().equals(right[name].is_null())
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                left[name], right[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not left[name].equals(right[name]):
            row_pairs = zip(left.to_pylist(), right.to_pylist(), strict=True)
            actual_row, expected_row = next(
                (a, b) for a, b in row_pairs if a[name] != b[name]
            )
            raise AssertionError(f"{name} differs:\n{actual_row}\n{expected_row}")


@contextmanager
def running_ahead(
    session, test: Callable, check: Callable[[str], None]
) -> Iterator[Mapping]:
    """Submit ``check`` to a thread pool for each selected test case and yield the futures by name.

    Small queries spend most of their time in planning, so running them concurrently saves time.
    """
    case_names = [
        item.callspec.params["name"] for item in session.items if item.function is test
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(check, name) for name in case_names}
    finally:
        pool.shutdown(cancel_futures=True)


def fail_once_after(monkeypatch, module, function_name):
    """Patch a function so its next call completes and then raises, simulating a crash."""
    original = getattr(module, function_name)

    def call_then_raise(*args):
        monkeypatch.setattr(module, function_name, original)
        original(*args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(module, function_name, call_then_raise)


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
