"""Tests for landing folder ingestion and feed parsing. The malformed files are synthetic."""

import hashlib
import os
import re
import shutil
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from quotemill.plans import loading, tables
from quotemill.plans.ingestion import ingest_exports, ingest_macro, ingest_source
from quotemill.plans.run import Run
from quotemill.sources import feeds
from quotemill.sources.landing import (
    inspect_files,
    landing_file_name,
    list_landing,
    read_pieces,
    build_file_inventory,
)
from quotemill.sources.lines import read_numbered_lines
from tests.support import evaluate_expression, fail_once_after, collect_sorted_tuples

PLAIN_FEED_CSV = (
    "\ufeffany,header\r\n"
    '2015-01-05, 1 ,N/A,NaN,2,"1,200"\r\n'
    "\r\n"
    "2015-01-06,1,2\r\n"
    "2015-01-07,1,2,3,4,5,6\n"
    '2015-01-08,1,2,3,4,"5\n'
    "junk,.,NA,,x,y"
)


def read_feed_records(spark, landing, *feed_names):
    return feeds.read_records(spark, str(landing), *feed_names)


def test_malformed_lines_are_rejected_and_invalid_values_are_kept(spark, landing):
    (landing / "plain~GOLD~20200314T120000~a.csv").write_bytes(PLAIN_FEED_CSV.encode())
    (landing / "macro~CPI~b.csv").write_text(
        "date,value\n2015-01-01,.\n2015-02-01,NaN\n"
    )
    records = read_feed_records(spark, landing, "plain", "macro")

    bars = feeds.raw_rows(records, feeds.PRICE_FEEDS)
    lineage = (*[None] * 5, datetime(2020, 3, 14, 12), "a.csv")
    assert collect_sorted_tuples(bars) == [
        ("GOLD", "2015-01-05", "1", None, None, "2", "1,200", *lineage),
        ("GOLD", "junk", ".", "NA", None, "x", "y", *lineage),
    ]
    macro = feeds.raw_rows(records, feeds.MACRO_FEEDS)
    assert collect_sorted_tuples(macro, "series", "obs_value") == [
        ("CPI", None),
        ("CPI", "NaN"),
    ]
    assert collect_sorted_tuples(
        feeds.get_rejected_records(records), "line_no", "reason", "line_text"
    ) == [
        (4, "TOO_FEW_FIELDS", "2015-01-06,1,2"),
        (5, "TOO_MANY_FIELDS", "2015-01-07,1,2,3,4,5,6"),
        (6, "OPEN_QUOTE", '2015-01-08,1,2,3,4,"5'),
    ]


def test_vendor_columns_are_mapped_by_per_file_header(spark, landing):
    (landing / "vendor~A~a.csv").write_bytes(
        "\ufeffPrice,Date,Vol.\n7,3/4/2020,1K\n".encode()
    )
    (landing / "vendor~B~b.csv").write_text(
        'Price,"Close",Close,date\n1,,3,2020-01-01\n1,2,3,\n'
    )
    bars = feeds.vendor_bars(read_feed_records(spark, landing, "vendor"))
    assert collect_sorted_tuples(
        bars, "symbol", "trade_date", "close_price", "trade_volume"
    ) == [
        ("A", date(2020, 4, 3), 7.0, 1000),
        ("B", None, None, None),
        ("B", None, 2.0, None),
    ]


def test_sheet_columns_are_mapped_by_header(spark, landing):
    (landing / "sheet~GOLD~s.csv").write_text(
        "euro_trend,Day,euro_price\n1,5/1/2015,1.1\n,x,?\n2,N/A,-1.00005\n0.0,y,1e3\n"
    )
    lines = feeds.quote_sheets(
        read_feed_records(spark, landing, "sheet"), {"quote_date": ["Day"]}
    )
    assert collect_sorted_tuples(
        lines, "line_no", "quote_date", "euro_price", "euro_trend", "silver_price"
    ) == [
        (2, "5/1/2015", 1.1, 1, None),
        (3, "x", None, None, None),
        (4, None, -1.0001, None, None),
        (5, "y", None, 0, None),
    ]


def test_file_metadata_round_trips_through_landing_file_name(spark, landing):
    files = [
        (
            "plain",
            "GC=F /é",
            "_a b+c%41~[x]*:.csv",
            datetime(2020, 3, 8, 2, 30, 0, 120),
        ),
        ("_other", "", "20200101T000000~empty", datetime(1999, 1, 2)),
    ]
    columns = ("feed", "source_key", "file_name", "landed_at")
    schema = "feed STRING, source_key STRING, file_name STRING, landed_at TIMESTAMP_NTZ"
    non_empty_name, empty_name = evaluate_expression(
        spark, landing_file_name(*columns), schema, files
    )
    (landing / non_empty_name).write_bytes(PLAIN_FEED_CSV.encode())
    (landing / empty_name).touch()
    (landing / "notes.txt").write_text("notes")
    os.utime(landing / "notes.txt", (0, 0))

    inventory = build_file_inventory(list_landing(spark, str(landing)))
    assert collect_sorted_tuples(inventory, *columns, "size_bytes", "checksum") == [
        (
            None,
            None,
            "notes.txt",
            datetime(1970, 1, 1),
            5,
            hashlib.md5(b"notes").hexdigest(),
        ),
        (*files[1], 0, hashlib.md5(b"").hexdigest()),
        (
            *files[0],
            len(PLAIN_FEED_CSV.encode()),
            hashlib.md5(PLAIN_FEED_CSV.encode()).hexdigest(),
        ),
    ]


@pytest.mark.parametrize(
    "name", ["plain~GOLD~a.csv", "plain~GOLD~20201399T000000~a.csv"]
)
def test_landed_at_falls_back_to_mtime_without_valid_timestamp(spark, landing, name):
    modified_at = datetime(2020, 7, 1, 9, 30, tzinfo=UTC)
    (landing / "july").mkdir()
    path = landing / "july" / name
    path.write_text("header\n")
    os.utime(path, (modified_at.timestamp(), modified_at.timestamp()))
    new_york_session = spark.newSession()
    new_york_session.conf.set("spark.sql.session.timeZone", "America/New_York")
    for session in (spark, new_york_session):
        assert list_landing(
            session, str(landing)
        ).first().landed_at == modified_at.replace(tzinfo=None)


@pytest.mark.parametrize("piece_bytes", [1, 2, 5, 1 << 30])
def test_lines_are_byte_exact_for_any_chunk_size(spark, landing, piece_bytes):
    contents = {
        "A [1]": "\ufeffa,é\r\nlone\rinside\r\n\r\n\n\ufefflast ends in\r",
        "B+": "top\r\n" + "x\r\n" * 9 + "no final line end",
        "C": "\n\n",
        "D": "",
    }
    for symbol, content in contents.items():
        (landing / f"plain~{symbol}~a.csv").write_bytes(content.encode())
    files = inspect_files(list_landing(spark, str(landing)), piece_bytes)
    lines = read_numbered_lines(read_pieces(files))
    assert collect_sorted_tuples(lines, "source_key", "line_no", "line_text") == [
        (symbol, line_no, re.sub(r"\r?\n", "", line))
        for symbol, content in contents.items()
        for line_no, line in enumerate(re.findall(r"[^\n]*\n|[^\n]+", content), start=1)
    ]
    assert collect_sorted_tuples(lines.select("header").distinct()) == [
        ([""],),
        (["a", "é"],),
        (["top"],),
    ]


def list_write_folders(warehouse):
    return sorted(Path(warehouse.root).glob("*/*/*"))


def test_each_file_is_loaded_once_and_left_in_place(warehouse, landing):
    (landing / "plain~GOLD~a.csv").write_bytes(PLAIN_FEED_CSV.encode())
    loading.load_landing(Run(warehouse, "first"), str(landing))
    (landing / "plain~OIL~a.csv").write_bytes(PLAIN_FEED_CSV.encode())
    loading.load_landing(Run(warehouse, "second"), str(landing))

    loaded = warehouse.read(tables.RAW_BARS)
    assert (
        collect_sorted_tuples(loaded, "symbol", "run_id")
        == [("GOLD", "first")] * 2 + [("OIL", "second")] * 2
    )
    assert warehouse.read(tables.QUARANTINE).count() == 6
    assert len(list(landing.iterdir())) == 2


def test_only_new_content_is_loaded_and_unchanged_rerun_is_noop(
    warehouse, landing, monkeypatch
):
    file = landing / "plain~GOLD~a.csv"
    file.write_text("header\n2015-01-05,1,2,1,2,3\n")
    loading.load_landing(Run(warehouse), str(landing))
    folders_before = list_write_folders(warehouse)
    with monkeypatch.context() as patch:
        patch.setattr(loading, "inspect_files", pytest.fail)
        loading.load_landing(Run(warehouse), str(landing))
    assert list_write_folders(warehouse) == folders_before
    assert not warehouse.exists(tables.QUARANTINE)

    os.utime(file, (0, 0))
    shutil.copytree(landing, landing / "copy")
    loading.load_landing(Run(warehouse), str(landing))
    assert collect_sorted_tuples(warehouse.read(tables.RAW_BARS), "close_price") == [
        ("2",)
    ]
    file.write_text("header\n2015-01-05,1,2,1,1,3\n")
    loading.load_landing(Run(warehouse), str(landing))
    assert collect_sorted_tuples(warehouse.read(tables.RAW_BARS), "close_price") == [
        ("1",),
        ("2",),
    ]


def test_file_deleted_after_interrupted_load_does_not_block_retry(
    warehouse, landing, monkeypatch
):
    for name in ("kept", "gone"):
        (landing / f"macro~CPI~{name}.csv").write_text("header\n2015-01-01,1\n")
    fail_once_after(monkeypatch, loading, "read_pieces")
    with pytest.raises(RuntimeError, match="stopped"):
        loading.load_landing(Run(warehouse), str(landing))
    (landing / "macro~CPI~gone.csv").unlink()
    loading.load_landing(Run(warehouse), str(landing))
    assert collect_sorted_tuples(warehouse.read(tables.RAW_MACRO), "file_name") == [
        ("kept.csv",)
    ]
    rejects = warehouse.read(tables.QUARANTINE)
    assert collect_sorted_tuples(rejects, "file_name", "reason") == [
        ("gone.csv", "FILE_CHANGED")
    ]


def test_ingest_source_loads_arbitrarily_named_files_and_folders(warehouse, landing):
    (landing / "gold" / "2015").mkdir(parents=True)
    for name in ("Gold Prices.csv", "_a~b~c.csv", "2015/.march"):
        (landing / "gold" / name).write_bytes(PLAIN_FEED_CSV.encode())
    (landing / "VIX.csv").touch()
    run = Run(warehouse)
    size = len(PLAIN_FEED_CSV.encode())

    file_summary = ingest_source(run, f"{landing}/gold/2015/.march", "plain", "GOLD")
    assert collect_sorted_tuples(file_summary) == [
        ("plain", "GOLD", 1, size, 2, 3, "OK")
    ]
    folder_summary = ingest_source(run, f"{landing}/gold/", "plain", "GOLD")
    assert collect_sorted_tuples(folder_summary) == [
        ("plain", "GOLD", 3, 3 * size, 6, 9, "OK")
    ]
    ingest_source(run, f"{landing}/VIX.csv", "macro", "VIX")
    assert warehouse.read(tables.RAW_BARS).count() == 6
    assert collect_sorted_tuples(run.logged(), "rows_out", "status") == [
        (0, "WARN"),
        (2, "OK"),
        (6, "OK"),
    ]


def test_ingestion_numbers_export_lines_and_warns_on_empty_table(warehouse, landing):
    (landing / "export~down~e.csv").write_bytes(b'a,"b,c"\r\n\n"open,quote\n')
    run = Run(warehouse)
    assert collect_sorted_tuples(ingest_exports(run, str(landing))) == [
        ("e.csv", "down", 1, 'a,"b,c"', 2),
        ("e.csv", "down", 2, "", 1),
        ("e.csv", "down", 3, '"open,quote', 0),
    ]
    assert ingest_macro(run, str(landing)).isEmpty()
    assert collect_sorted_tuples(run.logged(), "rows_out", "status") == [
        (0, "WARN"),
        (3, "OK"),
    ]
