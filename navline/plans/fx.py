"""Currency conversion at published CHF rates, gaps in the rate table, and the split
of CHF NAV changes into native and currency effects.

The rate table is bounded by its calendar and currency list (one rate per
currency and day), so Spark broadcasts it by its measured size when joining it
to the much larger cashflows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navline.functions.dates import date_from_key, key_from_date
from navline.functions.text import currency_code
from navline.operators.current import current_cashflows, current_valuations


def convert_to_chf(cashflows: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Each current cashflow at the published rate of its own currency and day, beside the supplied CHF."""
    flows = current_cashflows(cashflows).select(
        F.col("CashflowID").alias("cashflow_id"),
        F.col("FundID").alias("fund_id"),
        F.col("DateKey").alias("date_id"),
        currency_code("Currency").alias("currency"),
        F.col("Amount").alias("amount"),
        F.col("AmountCHF").alias("amount_chf_supplied"),
    )
    rates = fx_rates.where(F.col("ToCurrency") == F.lit("CHF")).select(
        F.col("FromCurrency").alias("currency"), F.col("DateKey").alias("date_id"), F.col("FXRate").alias("fx_rate")
    )
    joined = flows.join(rates, ["currency", "date_id"], "left")
    at_rate = F.round(F.col("amount") * F.col("fx_rate"), 2).cast("decimal(38,2)")
    return joined.select(
        "cashflow_id", "fund_id", "date_id", "currency", "amount", "fx_rate",
        at_rate.alias("amount_chf_at_rate"), "amount_chf_supplied",
        (at_rate - F.col("amount_chf_supplied")).cast("decimal(38,2)").alias("difference"),
    )


def fx_rate_gaps(fx_rates: DataFrame, cashflows: DataFrame) -> DataFrame:
    """Days strictly inside each currency's published range that have no rate, with the flows on them.

    Candidate days come from ``sequence`` over each currency's range, a
    calendar-bounded expansion per currency.
    """
    published = fx_rates.select(F.col("FromCurrency").alias("currency"), date_from_key("DateKey").alias("day")).where(
        F.col("day").isNotNull()
    )
    spans = published.groupBy("currency").agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    candidates = spans.where(F.datediff("_last", "_first") > 1).select(
        "currency", F.explode(F.sequence(F.date_add("_first", 1), F.date_sub("_last", 1))).alias("missing_date")
    )
    missing = candidates.join(
        published.select("currency", F.col("day").alias("missing_date")).distinct(), ["currency", "missing_date"], "left_anti"
    )
    flows = (
        current_cashflows(cashflows)
        .select(currency_code("Currency").alias("currency"), F.col("DateKey").alias("_key"))
        .groupBy("currency", "_key")
        .agg(F.count(F.lit(1)).alias("affected_flows"))
    )
    return (
        missing.withColumn("_key", key_from_date("missing_date"))
        .join(flows, ["currency", "_key"], "left")
        .select("currency", "missing_date", F.coalesce(F.col("affected_flows"), F.lit(0)).cast("bigint").alias("affected_flows"))
    )


def fx_effect_bridge(nav: DataFrame) -> DataFrame:
    """Split each valuation's change in CHF NAV into a native change and a currency effect.

    Against the fund's previous current valuation (next smaller ValuationDateKey,
    ties by NAVID; none for the first, which opens at NAV 0 and its own rate):
    local_effect_chf = (NAV - opening NAV) x opening rate, currency_effect_chf =
    NAV x (rate - opening rate), each rounded half up to cents.  residual_chf is
    the reported NAVCHF change minus both effects, the rounding of the supplied
    CHF amounts.  The window is partitioned by fund and ordered by quarter, so a
    partition holds one fund's valuations only.
    """
    previous = Window.partitionBy("FundID").orderBy(F.col("ValuationDateKey").asc_nulls_first(), F.col("NAVID").asc())
    vals = current_valuations(nav).select(
        "NAVID", "FundID", "ValuationDateKey", "Currency", "NAV", "FXRateToCHF", "NAVCHF",
        F.lag("NAV").over(previous).alias("_open_nav"),
        F.lag("FXRateToCHF").over(previous).alias("_open_rate"),
        F.lag("NAVCHF").over(previous).alias("_open_chf"),
    )
    bridged = vals.selectExpr(
        "NAVID AS nav_id", "FundID AS fund_id", "ValuationDateKey AS valuation_date_key", "Currency AS currency",
        "CAST(coalesce(_open_nav, 0) AS decimal(19,2)) AS opening_nav", "NAV AS closing_nav",
        "coalesce(_open_rate, FXRateToCHF) AS opening_rate", "FXRateToCHF AS closing_rate",
        "CAST(NAVCHF - coalesce(_open_chf, 0) AS decimal(38,2)) AS nav_change_chf",
    )
    effects = bridged.selectExpr(
        "*",
        "CAST(round(CAST(closing_nav - opening_nav AS decimal(20,2)) * CAST(opening_rate AS decimal(16,6)), 2)"
        " AS decimal(38,2)) AS local_effect_chf",
        "CAST(round(closing_nav * CAST(closing_rate - opening_rate AS decimal(16,6)), 2) AS decimal(38,2))"
        " AS currency_effect_chf",
    )
    return effects.selectExpr(
        "*", "CAST(nav_change_chf - local_effect_chf - currency_effect_chf AS decimal(38,2)) AS residual_chf"
    )
