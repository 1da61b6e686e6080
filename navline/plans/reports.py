"""Post-load and post-build reports: counts, previews, scorecard and audits.

Previews are top-n queries with a total order, which Spark plans as
``TakeOrderedAndProject`` (a per-partition top-n then a merge of n rows per
partition), so they never sort a whole table.  Newest-per-group uses a ranked
window filter that Spark turns into a per-partition group limit.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navline.sources.schemas import RAW_TABLES

IDENTITY_TOLERANCE = Decimal("0.000001")


def raw_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Name and row count of each raw table, repeats and invalid rows included."""
    counts = [
        tables[t.name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t.name).alias("table_name"), "row_count"
        )
        for t in RAW_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


def raw_preview(cashflows: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` landed cashflow rows by CashflowID then LoadedAt, as delivered."""
    return cashflows.orderBy(F.col("CashflowID").asc_nulls_first(), F.col("LoadedAt").asc_nulls_first()).limit(n)


def first_rows(table: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of a landed table by ``key``, as delivered, repeats included."""
    return table.orderBy(F.col(key).asc_nulls_last()).limit(n)


def j_curve_preview(curve: DataFrame, n: int = 1000) -> DataFrame:
    return curve.orderBy(F.col("fund_id").asc_nulls_first(), F.col("cashflow_date").asc_nulls_first()).limit(n)


def latest_scorecard(mart: DataFrame) -> DataFrame:
    """Each fund's newest mart row (greatest valuation key, then greatest nav_id)."""
    newest = Window.partitionBy("fund_id").orderBy(
        F.col("valuation_date_key").desc_nulls_last(), F.col("nav_id").desc_nulls_last()
    )
    return (
        mart.withColumn("_rank", F.row_number().over(newest))
        .where(F.col("_rank") == 1)
        .select(
            "fund_id", "fund_name", "valuation_date", "nav_amount_chf", "cumulative_paid_in_chf",
            "cumulative_distributions_chf", "total_value_chf", "dpi", "rvpi", "tvpi", "break_even_flag",
        )
    )


def irr_inputs_for_fund(inputs: DataFrame, fund_id: int = 1, n: int = 10000) -> DataFrame:
    """One fund's rate-of-return input rows in date order, at most ``n``."""
    return (
        inputs.where(F.col("fund_id") == F.lit(fund_id))
        .orderBy(
            F.col("valuation_date").asc_nulls_first(),
            F.col("irr_event_date").asc_nulls_first(),
            F.col("irr_row_type").asc_nulls_first(),
            F.col("irr_cashflow_amount_chf").asc_nulls_first(),
        )
        .limit(n)
    )


def tvpi_identity(mart: DataFrame, tolerance: Decimal = IDENTITY_TOLERANCE) -> DataFrame:
    """Mart rows where TVPI and DPI + RVPI differ by more than ``tolerance``, compared in decimal."""
    gap = (F.col("tvpi") - (F.col("dpi") + F.col("rvpi"))).cast("decimal(38,6)")
    return (
        mart.where(F.col("tvpi").isNotNull() & F.col("dpi").isNotNull() & F.col("rvpi").isNotNull())
        .select("nav_id", "fund_id", "valuation_date", "dpi", "rvpi", "tvpi", gap.alias("gap"))
        .where(F.abs(F.col("gap")) > F.lit(tolerance))
    )


def _mart_order(mart: DataFrame) -> DataFrame:
    return mart.orderBy(
        F.col("fund_id").asc_nulls_first(), F.col("valuation_date_key").asc_nulls_first(), F.col("nav_id").asc_nulls_first()
    )


def mart_preview(mart: DataFrame, n: int = 1000) -> DataFrame:
    return _mart_order(mart).limit(n)


def mart_preview_rounded(mart: DataFrame, n: int = 1000) -> DataFrame:
    """The first ``n`` mart rows with CHF amounts and multiples at two decimals, half away from zero."""
    money = ["nav_amount_chf", "cumulative_paid_in_chf", "cumulative_distributions_chf", "total_value_chf",
             "value_creation_chf"]
    multiples = ["dpi", "rvpi", "tvpi"]
    return _mart_order(mart).limit(n).select(
        "nav_id", "fund_id", "fund_name", "valuation_date",
        *[F.col(c).cast("decimal(18,2)").alias(c) for c in money],
        *[F.col(c).cast("decimal(10,2)").alias(c) for c in multiples],
        "break_even_flag",
    )
