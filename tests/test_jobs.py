"""End-to-end tests for the batch jobs, mostly run through the CLI."""

import uuid
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from quotemill import schemas
from quotemill.cli import main
from quotemill.functions.expressions import column_map
from quotemill.operators.runs import get_latest_run_steps, run_health
from quotemill.plans import tables
from quotemill.plans.run import Run
from quotemill.plans.study import run_study
from quotemill.plans.validation import validate_stored_layers
from tests.support import (
    MONDAY,
    assert_same_rows,
    make_df,
    make_raw_bar,
    raw_bars,
    sample_folder,
    collect_sorted_tuples,
)

MONTHLY_DATES = [f"{2012 + n // 12}-{1 + n % 12:02d}-10" for n in range(30)]


def make_price_csv(step):
    bars = (
        f"{trade_date},10,99,1,{10 + n * step % 7},1K"
        for n, trade_date in enumerate(MONTHLY_DATES)
    )
    return "\n".join(["header", *bars, "a line that was cut short"])


def make_macro_csv(step):
    return "\n".join(
        [
            "header",
            *(
                f"{obs_date},{12 + n * step % 17}"
                for n, obs_date in enumerate(MONTHLY_DATES)
            ),
        ]
    )


@pytest.fixture
def command(spark, tmp_path, landing, warehouse):
    """Set up a small dataset and return a function that runs a CLI command and reads its output."""
    landing_files = {
        "plain~GOLD~gold.csv": make_price_csv(2),
        "plain~OIL~oil.csv": make_price_csv(3),
        "macro~DXY~dxy.csv": make_macro_csv(3),
        "macro~VIX~vix.csv": make_macro_csv(5),
        "export~across~supply.csv": "region,2012,2013,2014\nWorld,90,91,89\n",
        "export~down~empty.csv": "",
    }
    for name, content in landing_files.items():
        (landing / name).write_text(content)
    history = [
        make_raw_bar(MONDAY, 50, run_id="earlier"),
        make_raw_bar(None, 1, symbol="DUD"),
    ]
    inputs = {
        "raw_bars": raw_bars(spark, history),
        "asset_pairs": [(1, "GOLD", "OIL", "DXY", "VIX", None, "supply.csv")],
        "raw_macro": [],
        "supply_exports": [("supply.csv", "across", "")],
        "quote_sheets": [("SHEET", 1, "5/1/2015", *[0.0] * 10, None, 1)],
        "market_events": [(MONDAY, "SUPPLY", "Quota cut")],
        "advice_rules": [(f"H{n}", "theme", "act", "wait") for n in range(1, 7)],
    }
    for name, rows in inputs.items():
        df = (
            make_df(spark, schemas.INPUT_TABLES[name], rows)
            if isinstance(rows, list)
            else rows
        )
        pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")

    def run_command(name, *args):
        output_dir = str(tmp_path / uuid.uuid4().hex)
        data_args = (
            [] if name in ("ingest", "validate", "sizes") else [f"--data={tmp_path}"]
        )
        main(
            [
                name,
                *args,
                *data_args,
                f"--warehouse={warehouse.root}",
                f"--out={output_dir}",
            ]
        )
        return spark.read.parquet(output_dir)

    return run_command


def test_daily_job_can_be_rerun(command, landing, warehouse):
    first_run = command("daily", f"--landing={landing}")
    columns = (
        "symbol",
        "raw_rows",
        "loaded_rows",
        "high_checks",
        "fact_rows",
        "pair_days",
    )
    assert collect_sorted_tuples(first_run, *columns, "last_close") == [
        ("DUD", 1, 0, 1, 0, 0, None),
        ("GOLD", 31, 30, 0, 31, 31, 50.0),
        ("OIL", 30, 30, 0, 30, 0, 13.0),
    ]
    assert collect_sorted_tuples(
        command("daily", f"--landing={landing}")
    ) == collect_sorted_tuples(first_run)
    assert warehouse.read(tables.QUARANTINE).count() == 2
    assert warehouse.read(tables.QUALITY_LOG).count() == 2 * 3 * 6

    counts = command(
        "sql", "SELECT count(*) AS days, count(b_close) AS both FROM daily_pair_view"
    )
    assert collect_sorted_tuples(counts) == [(31, 30)]


def test_monthly_job_logs_every_step_and_publishes_reports(
    spark, command, landing, warehouse
):
    log = command("monthly", f"--landing={landing}")
    assert collect_sorted_tuples(
        log, "step_no", "object_name", "rows_in", "rows_out", "rows_dropped"
    ) == [
        (1, "number_export_lines", None, 2, None),
        (1, "raw_bars", None, 62, None),
        (1, "raw_macro", None, 60, None),
        (2, "monthly_supply", None, 36, None),
        (3, "profile_raw_bars", None, 3, None),
        (4, "clean_closes", 62, 61, 1),
        (4, "clean_macro_observations", 60, 60, 0),
        (5, "market_signals", None, 30, None),
        (5, "monthly_panel", None, 30, None),
        (6, "volatility_regime_profile", None, 3, None),
        (7, "hypothesis_scorecard", None, 6, None),
        (8, "recommendations", None, 6, None),
    ]
    counts_by_run = warehouse.read(tables.RAW_BARS).groupBy("run_id").count()
    assert dict(counts_by_run.collect()) == {"earlier": 1, log.first().run_id: 61}
    report = warehouse.read(tables.CLEANING_REPORT).filter("kind = 'supply'")
    assert collect_sorted_tuples(report, "dataset", "raw_rows") == [
        ("empty.csv", 0),
        ("supply.csv", 2),
    ]
    assert spark.table("executive_brief").count() == 14

    raw_files = sorted(warehouse.read(tables.RAW_BARS).inputFiles())
    pairs_without_vix = [(1, "GOLD", "OIL", "DXY", None, None, "supply.csv")]
    pq.write_table(
        make_df(spark, schemas.ASSET_PAIRS, pairs_without_vix).toArrow(),
        landing.parent / "asset_pairs.parquet",
    )
    rerun_log = command("monthly", f"--landing={landing}")
    warned_objects = collect_sorted_tuples(
        rerun_log.filter("status = 'WARN'"), "object_name"
    )
    assert warned_objects == [("monthly_panel",), ("volatility_regime_profile",)]
    assert sorted(warehouse.read(tables.RAW_BARS).inputFiles()) == raw_files
    health = collect_sorted_tuples(
        spark.table("run_health"), "is_latest", "stages_logged", "run_status"
    )
    assert health == [(False, 12, "HEALTHY"), (True, 12, "WARN")]


def test_load_and_refresh_populate_fact_table(command, landing, warehouse):
    main(["load", f"--landing={landing}", f"--warehouse={warehouse.root}"])
    main(
        [
            "refresh",
            f"--warehouse={warehouse.root}",
            "--calendar",
            "2013-01-01",
            "2013-12-31",
        ]
    )
    counts_sql = "SELECT symbol, count(*) AS bars, count(year) AS dated FROM daily_fact GROUP BY symbol"
    assert collect_sorted_tuples(command("sql", counts_sql)) == [
        ("GOLD", 30, 12),
        ("OIL", 30, 12),
    ]


def test_ingested_data_is_visible_to_downstream_jobs(command, tmp_path):
    (tmp_path / "Tin prices.csv").write_text(make_price_csv(1))
    command("ingest", str(tmp_path / "Tin prices.csv"), "--feed=plain", "--key=TIN")
    assert ("TIN", 30) in collect_sorted_tuples(command("audit"), "symbol", "bar_days")
    assert ("TIN", 30) in collect_sorted_tuples(
        command("recheck"), "symbol", "total_rows"
    )


def test_platform_runs_all_jobs_on_shared_raw_layer(command, landing, warehouse):
    first_run = command("platform", f"--landing={landing}")
    columns = (
        "dataset",
        "raw_rows",
        "loaded_rows",
        "clean_rows",
        "blank_dates",
        "fact_rows",
    )
    assert collect_sorted_tuples(first_run, *columns, "calendar_gaps") == [
        ("DUD", 1, 0, 0, 1, 0, 0),
        ("DXY", 30, 30, 30, None, None, None),
        ("GOLD", 31, 30, 31, 0, 31, 30),
        ("OIL", 30, 30, 30, 0, 30, 29),
        ("VIX", 30, 30, 30, None, None, None),
    ]
    load_tags = warehouse.tags(tables.RAW_BARS)
    assert_same_rows(command("platform", f"--landing={landing}"), first_run)
    assert warehouse.tags(tables.RAW_BARS) == load_tags


def test_landed_sheets_override_stored_quotes(command, landing, warehouse):
    csv_template = "rhodium_price,quote_date\n{},5/1/2015\nshort\n"
    (landing / "sheet~SHEET~20200102T000000~a.csv").write_text(csv_template.format(8))
    (landing / "sheet~SHEET~20200101T000000~b.csv").write_text(csv_template.format(7))
    (landing / "sheet~NEW~empty.csv").touch()
    columns = (
        "symbol",
        "file_count",
        "loaded_rows",
        "lines_rejected",
        "sheet_days",
        "total_rows",
    )
    assert collect_sorted_tuples(
        command("sheets", f"--landing={landing}"), *columns, "rhodium_repairs"
    ) == [
        ("NEW", 1, 0, 0, 0, None, None),
        ("SHEET", 2, 2, 2, 1, 3, 0),
    ]
    assert collect_sorted_tuples(
        warehouse.read(tables.QUOTES).dropna(), "quote_value"
    ) == [(8.0,)]


def test_validation_detects_corrupted_fact_table(command, landing, warehouse):
    command("daily", f"--landing={landing}")
    assert collect_sorted_tuples(command("validate"), "status") == [("OK",)] * 3
    # Corrupt three GOLD fact rows on purpose: drop one, shift one's date and null one's volume.
    corrupted_columns = column_map(
        trade_volume="if(symbol = 'GOLD' AND year_month = '2012-02', NULL, trade_volume)",
        trade_date="if(year = 2015, trade_date + 1, trade_date)",
    )
    fact = warehouse.read(tables.DAILY_FACT).filter(
        "symbol <> 'GOLD' OR year_month <> '2012-01'"
    )
    warehouse.replace(tables.DAILY_FACT, fact.withColumns(corrupted_columns))
    assert collect_sorted_tuples(command("validate").drop("earliest", "latest")) == [
        ("DUD", 1, 0, 0, 0, 0, 0, 0, "OK"),
        ("GOLD", 31, 31, 30, 1, 2, 1, 1, "MISMATCH"),
        ("OIL", 30, 30, 30, 0, 0, 0, 0, "OK"),
    ]
    gold_counts = validate_stored_layers(warehouse).filter("symbol = 'GOLD'")
    assert collect_sorted_tuples(
        gold_counts, "staging_rows", "fact_rows", "null_volume"
    ) == [(31, 30, 1)]
    row_counts = dict(
        collect_sorted_tuples(command("sizes"), "table_name", "row_count")
    )
    assert [row_counts[name] for name in ("raw_bars", "daily_bars", "daily_fact")] == [
        62,
        61,
        60,
    ]


def test_audit_covers_symbols_from_bars_and_sheets(command):
    columns = (
        "symbol",
        "bar_days",
        "empty_cells",
        "non_positive_quotes",
        "rhodium_repairs",
    )
    assert collect_sorted_tuples(command("audit"), *columns) == [
        ("DUD", 0, None, None, None),
        ("GOLD", 1, None, None, None),
        ("SHEET", 0, 1, 10, 1),
    ]
    high_severity_checks = command("recheck").filter("severity = 'HIGH'")
    assert collect_sorted_tuples(high_severity_checks, "symbol", "check_name") == [
        ("DUD", "NULL_OR_BLANK_DATE")
    ]


def test_study_reports_pair_with_one_month_and_no_macro_data(spark, warehouse):
    pairs = [
        (1, "GOLD", "GOLD", None, "VIX", None, None),
        (2, "GOLD", "OIL", *[None] * 4),
    ]
    study = run_study(
        warehouse,
        raw_bars(spark, [make_raw_bar(MONDAY, 50)]),
        make_df(spark, schemas.RAW_MACRO, []),
        make_df(spark, schemas.SUPPLY_EXPORTS, []),
        make_df(spark, schemas.ASSET_PAIRS, pairs),
    )
    null_stats = [None] * 6
    assert collect_sorted_tuples(study.findings()) == [
        (1, 1, 0, 0, 0, 0, *null_stats, "not linked", *[None] * 3)
    ]
    assert collect_sorted_tuples(study.without_macro_overlap(), "pair_id") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_tuples(study.cleaning_report, "dataset", "clean_rows") == [
        ("GOLD", 1)
    ]


def test_cli_prints_query_result_and_superseded_folders(spark, warehouse, capsys):
    main(["query", "run_health", f"--data={sample_folder('sf0.001')}"])
    assert "HEALTHY" in capsys.readouterr().out
    for _ in range(2):
        warehouse.replace(tables.EVENTS, spark.range(1))
    main(["superseded", f"--warehouse={warehouse.root}"])
    (output_line,) = capsys.readouterr().out.splitlines()
    assert "event_calendar/00000001-" in output_line


def test_step_failure_is_logged_and_reraised(spark, warehouse):
    run = Run(warehouse)
    with pytest.raises(Exception, match="disk full"), run.step(
        4, "CLEAN", "clean"
    ) as step:
        step.store(tables.CLOSES, spark.range(0))
        step.store(
            tables.OBSERVATIONS,
            spark.range(1).filter("raise_error('disk full') IS NULL"),
        )
    with pytest.raises(KeyError), run.step(5, "ANALYTICS", "panel"):
        raise KeyError("before any table")
    assert collect_sorted_tuples(
        run.logged(), "step_no", "object_name", "rows_out", "status"
    ) == [
        (4, "clean_closes", 0, "WARN"),
        (4, "clean_macro_observations", None, "FAIL"),
        (5, "panel", None, "FAIL"),
    ]


def test_latest_run_tie_is_broken_by_highest_run_id(spark):
    noon = datetime(2020, 1, 1, 12)
    evening = datetime(2020, 1, 1, 18)
    rows = [
        ("a", "FAIL", noon),
        ("b", "warn", noon),
        ("b", None, noon),
        (None, "OK", evening),
    ]
    log = make_df(spark, "run_id STRING, status STRING, logged_at TIMESTAMP_NTZ", rows)
    assert collect_sorted_tuples(
        run_health(log), "run_id", "run_status", "is_latest"
    ) == [
        ("a", "FAIL", False),
        ("b", "HEALTHY", True),
    ]
    assert collect_sorted_tuples(get_latest_run_steps(log), "run_id") == [
        ("b",),
        ("b",),
    ]
    assert get_latest_run_steps(log.filter("run_id IS NULL")).isEmpty()
