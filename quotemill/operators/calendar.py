"""Build the date dimension and join it to fact tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.dates import is_weekend, year_month, year_quarter
from quotemill.functions.expressions import literal, aliased_columns

FIRST_DAY = date(2011, 1, 1)
LAST_DAY = date(2019, 12, 31)

FACT_CALENDAR_COLUMNS = (
    "year",
    "quarter",
    "month",
    "month_name",
    "year_quarter",
    "year_month",
    "is_weekday",
)


def date_dimension(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    """Build one row per day from ``start_date`` to ``end_date``, inclusive.

    ``week_of_year`` is the ISO week number, and ``day_of_week`` is 0 for Sunday.
    """
    date_col = "calendar_date"
    return (
        spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
        .select(
            *aliased_columns(
                calendar_date=f"date_add({literal(start_date)}, CAST(id AS INT))"
            )
        )
        .select(
            date_col,
            *aliased_columns(
                year=f"year({date_col})",
                quarter=f"quarter({date_col})",
                month=f"month({date_col})",
                month_name=f"monthname({date_col})",
                day_of_month=f"dayofmonth({date_col})",
                day_of_week=f"dayofweek({date_col}) - 1",
                day_name=f"dayname({date_col})",
                week_of_year=f"weekofyear({date_col})",
                year_quarter=year_quarter(date_col),
                year_month=year_month(date_col),
                is_weekday=f"NOT {is_weekend(date_col)}",
                is_month_end=f"{date_col} = last_day({date_col})",
                is_quarter_end=f"{date_col} = last_day({date_col}) AND month({date_col}) % 3 = 0",
            ),
        )
    )


def with_calendar(
    rows: DataFrame,
    dimension: DataFrame,
    columns: Sequence[str] = FACT_CALENDAR_COLUMNS,
) -> DataFrame:
    """Left join calendar ``columns`` on ``trade_date``. Dates outside the dimension get nulls."""
    calendar_df = dimension.select(
        *aliased_columns(trade_date="calendar_date"), *columns
    )
    return rows.join(calendar_df.hint("broadcast"), "trade_date", "left")


def trading_calendar(dimension: DataFrame, bars: DataFrame) -> DataFrame:
    """Add the number of symbols traded on each day to the date dimension."""
    counts_df = bars.groupBy(*aliased_columns(calendar_date="trade_date")).agg(
        *aliased_columns(symbols_traded="count(*)")
    )
    return dimension.join(counts_df, "calendar_date", "left").fillna(
        {"symbols_traded": 0}
    )
