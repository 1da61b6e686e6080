"""Calendar rows rebuilt from dates: an exact round trip, and planted defects found."""

import datetime as dt

import support
from pyspark.sql import functions as F

from navline import jobs
from navline.plans.calendar import build_calendar, date_dim_consistency
from navline.sources.extracts import RawTables


def test_built_calendar_equals_the_delivered_one(spark):
    given = RawTables(spark, support.data_dir("sf0.001")).date_dim
    first, last = given.agg(F.min("DateKey"), F.max("DateKey")).first()
    start = dt.datetime.strptime(str(first), "%Y%m%d").date()
    end = dt.datetime.strptime(str(last), "%Y%m%d").date()
    built = build_calendar(spark, start, end)
    assert [(f.name, f.dataType) for f in built.schema] == [(f.name, f.dataType) for f in given.schema]
    assert built.exceptAll(given).count() == 0 and given.exceptAll(built).count() == 0


def test_consistency_finds_planted_defects(spark):
    assert {r["mismatches"] for r in jobs.date_dim_consistency(spark, support.data_dir("sf0.001")).collect()} == {0}
    given = RawTables(spark, support.data_dir("sf0.001")).date_dim
    # Two delivered rows altered for the test: a wrong day name and a wrong weekend flag.
    broken = given.withColumn(
        "DayName", F.when(F.col("DateKey") == 20200101, F.lit("Friday")).otherwise(F.col("DayName"))
    ).withColumn(
        "IsWeekendFlag", F.when(F.col("DateKey") == 20200104, F.lit("No")).otherwise(F.col("IsWeekendFlag"))
    )
    got = {r["column_name"]: r["mismatches"] for r in date_dim_consistency(broken).collect()}
    assert got["DayName"] == 1 and got["IsWeekendFlag"] == 1
    assert sum(got.values()) == 2
