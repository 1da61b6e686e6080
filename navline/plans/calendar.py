"""The calendar dimension: build it from a date range, or audit a delivered one.

Every attribute of a calendar row follows from its date: serial number (days
since 1899-12-30), ISO weekday (Monday = 1) and ISO week, English day and month
names, quarter labels (``Q2``, ``2019 Q2``), ``yyyy-MM`` month label and
``Yes``/``No`` period flags.  ``build_calendar`` produces the rows that the
``date_dim`` extract carries; ``date_dim_consistency`` recomputes every
attribute from each delivered DateKey and counts disagreements per column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navline.functions.dates import date_from_key_sql
from navline.sources.schemas import DATE_DIM


def _flag(condition: str) -> str:
    return f"CASE WHEN {condition} THEN 'Yes' ELSE 'No' END"


def calendar_attributes(day: str = "day") -> list[tuple[str, str]]:
    """(date_dim column, SQL expression over the date column ``day``) for every calendar attribute."""
    quarter_start = f"trunc({day}, 'quarter')"
    weekday = f"((dayofweek({day}) + 5) % 7 + 1)"
    return [
        ("DateKey", f"CAST(date_format({day}, 'yyyyMMdd') AS INT)"),
        ("Date", f"datediff({day}, DATE'1899-12-30')"),
        ("DayNumber", f"dayofmonth({day})"),
        ("DayName", f"date_format({day}, 'EEEE')"),
        ("DayOfWeekISO", weekday),
        ("WeekOfYear", f"weekofyear({day})"),
        ("Month", f"month({day})"),
        ("MonthName", f"date_format({day}, 'MMMM')"),
        ("MonthShort", f"date_format({day}, 'MMM')"),
        ("Quarter", f"concat('Q', CAST(quarter({day}) AS STRING))"),
        ("QuarterNum", f"quarter({day})"),
        ("Year", f"year({day})"),
        ("YearQuarter", f"concat(CAST(year({day}) AS STRING), ' Q', CAST(quarter({day}) AS STRING))"),
        ("YearMonth", f"date_format({day}, 'yyyy-MM')"),
        ("MonthStartFlag", _flag(f"dayofmonth({day}) = 1")),
        ("MonthEndFlag", _flag(f"{day} = last_day({day})")),
        ("QuarterStartFlag", _flag(f"{day} = {quarter_start}")),
        ("QuarterEndFlag", _flag(f"{day} = last_day(add_months({quarter_start}, 2))")),
        ("YearStartFlag", _flag(f"month({day}) = 1 AND dayofmonth({day}) = 1")),
        ("YearEndFlag", _flag(f"month({day}) = 12 AND dayofmonth({day}) = 31")),
        ("IsWeekendFlag", _flag(f"{weekday} >= 6")),
    ]


def build_calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One ``date_dim`` row per day from ``start`` to ``end`` inclusive.

    The days come from ``sequence`` over the range, a calendar-bounded expansion.
    """
    seed = spark.createDataFrame([(start, end)], "start date, end date")
    days = seed.select(F.explode(F.sequence("start", "end")).alias("day"))
    return days.selectExpr(*[f"{sql} AS {name}" for name, sql in calendar_attributes()]).select(
        *[F.col(c.name).cast(c.dtype).alias(c.name) for c in DATE_DIM.columns]
    )


def date_dim_consistency(date_dim: DataFrame) -> DataFrame:
    """Per calendar column, how many delivered rows disagree with the value recomputed from DateKey.

    A row whose DateKey is not a real day counts as a mismatch in every column.
    """
    rebuilt = date_dim.selectExpr("*", f"{date_from_key_sql('DateKey')} AS _day")
    checks = [
        (name, f"count_if(NOT ({name} <=> CAST({sql} AS {dtype})))")
        for (name, sql), dtype in (
            ((n, s), DATE_DIM.schema[n].dataType.simpleString()) for n, s in calendar_attributes("_day")
        )
    ]
    counts = rebuilt.selectExpr("count(1) AS rows_checked", *[f"{expr} AS `{name}`" for name, expr in checks])
    entries = ", ".join(f"'{name}', `{name}`" for name, _ in checks)
    return counts.selectExpr(
        "rows_checked", f"stack({len(checks)}, {entries}) AS (column_name, mismatches)"
    ).select("column_name", "rows_checked", "mismatches")
