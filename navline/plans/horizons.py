"""Returns over fixed horizons, valuations between reporting dates, and how well forecasts would have done.

All three reduce flows to one row per fund and day, or per strategy and quarter of first close, before anything is
repeated per horizon, month or forecast year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navline.functions.dates import date_from_key
from navline.functions.money import distribution_part, paid_in_part
from navline.functions.text import currency_code
from navline.operators.asof import cumulative_asof
from navline.operators.current import current_cashflows, current_valuations, distinct_funds
from navline.operators.nearest import nearest_earlier
from navline.operators.xirr import xirr

HORIZONS = {"1y": 1, "3y": 3, "5y": 5, "10y": 10, "inception": None}


def pooled_horizon_returns(nav: DataFrame, cashflows: DataFrame, funds: DataFrame, year: int = 2025) -> DataFrame:
    """Money-weighted CHF return of all funds, each strategy and each vintage over ``HORIZONS`` up to the end of ``year``.

    A horizon opens with the value of the group's holdings at its start, as if they were bought then, and closes with
    their value at the end.  Funds count in every group as one pool, so large funds weigh more.
    """
    levels = {"total": "'all'", "strategy": "Strategy", "vintage": "VintageYear"}
    pools = ", ".join(f"struct('{level}' AS level, CAST({value} AS STRING) AS group_value)" for level, value in levels.items())
    groups = distinct_funds(funds).selectExpr("FundID AS fund_id", f"explode(array({pools})) AS pool")
    opens = {name: "NULL" if years is None else f"'{year - years}-12-31'" for name, years in HORIZONS.items()}
    starts = ", ".join(f"struct('{name}' AS horizon, CAST({day} AS DATE) AS start)" for name, day in opens.items())
    end = f"DATE'{year}-12-31'"
    flows = current_cashflows(cashflows).select(
        F.col("FundID").alias("fund_id"), date_from_key("DateKey").alias("day"), F.col("AmountCHF").alias("flow")
    ).where(f"day <= {end} AND flow IS NOT NULL")
    values = current_valuations(nav).select(
        F.col("FundID").alias("fund_id"), date_from_key("ValuationDateKey").alias("day"), F.col("NAVCHF").alias("value")
    ).where(f"month(day) = 12 AND day(day) = 31 AND day <= {end}")
    daily = (
        flows.unionByName(values, allowMissingColumns=True).groupBy("fund_id", "day").agg(F.sum("flow").alias("flow"), F.sum("value").alias("value"))
        .join(groups, "fund_id").groupBy("pool", "day").agg(F.sum("flow").alias("flow"), F.sum("value").alias("value"))
    )
    each = groups.select("pool").distinct().selectExpr("pool", f"explode(array({starts})) AS span")
    dated = daily.selectExpr("pool", "day", "flow", "value", f"explode(array({starts})) AS span").selectExpr(
        "pool", "span", "day", "CASE WHEN span.start IS NULL OR day > span.start THEN flow END AS flow",
        "CASE WHEN day = span.start THEN value END AS opening", f"CASE WHEN day = {end} THEN value END AS closing",
    )
    sums = dated.groupBy("pool", "span").agg(*[F.sum(c).alias(c) for c in ("opening", "flow", "closing")])
    # Pools can have no name; as JSON they and their horizon make a key that is never NULL.
    series = F.to_json(F.struct("pool", "span.horizon"))
    amount = F.expr("coalesce(flow, 0) - coalesce(opening, 0) + coalesce(closing, 0)")
    rates = xirr(dated.select(series.alias("series"), "day", amount.alias("amount")).where("amount <> 0"), ["series"], "day", "amount")
    found = sums.withColumn("series", series).join(rates, "series", "left").drop("pool", "span")
    money = [f"CAST(coalesce({c}, 0) AS DECIMAL(38,2)) AS {name}_chf" for c, name in
             (("opening", "opening_nav"), ("flow", "net_flow"), ("closing", "closing_nav"))]
    return each.withColumn("series", series).join(found, "series", "left").selectExpr(
        "pool.level AS level", "pool.group_value AS group_value", "span.horizon AS horizon", *money, "xirr"
    )


def monthly_nav_estimate(nav: DataFrame, cashflows: DataFrame, fx_rates: DataFrame, until: str = "2025-12-31") -> DataFrame:
    """Each fund's value at every month end: its last valuation moved on by the flows since, and in CHF at that day's rate."""
    base = F.struct("nav_id", "day", "nav", "currency")
    valued = current_valuations(nav).select(
        F.col("FundID").alias("fund_id"), F.col("NAVID").alias("nav_id"), date_from_key("ValuationDateKey").alias("day"),
        F.col("NAV").alias("nav"), currency_code("Currency").alias("currency"),
    ).where("day IS NOT NULL")
    months = valued.groupBy("fund_id").agg(F.min("day").alias("first")).where(f"first <= DATE'{until}'").selectExpr(
        "fund_id", f"explode(sequence(trunc(first, 'MM'), DATE'{until}', INTERVAL 1 MONTH)) AS month"
    ).selectExpr("fund_id", "last_day(month) AS month_end").where(f"month_end <= DATE'{until}'")
    based = nearest_earlier(months, valued, ["fund_id"], "month_end", "day", base, F.col("nav_id"), "base")
    based = based.select("fund_id", "month_end", "base.*").withColumnRenamed("day", "base_date")

    flows = current_cashflows(cashflows).select(
        F.col("FundID").alias("fund_id"), date_from_key("DateKey").alias("flow_day"), (-F.col("Amount")).alias("amount")
    )
    summed = cumulative_asof(based, flows, "fund_id", "month_end", "flow_day", {"so_far": F.col("amount")})
    summed = cumulative_asof(summed, flows, "fund_id", "base_date", "flow_day", {"at_base": F.col("amount")})

    rates = fx_rates.where(currency_code("ToCurrency") == "CHF").select(
        currency_code("FromCurrency").alias("currency"), date_from_key("DateKey").alias("rate_day"), "FXRateID", "FXRate"
    )
    asked = summed.select("currency", "month_end").distinct()  # few, though many funds share a currency
    rated = nearest_earlier(asked, rates, ["currency"], "month_end", "rate_day", F.col("FXRate"), F.col("FXRateID"), "fx_rate")
    estimate = summed.withColumn("net_flow", F.expr("CAST(so_far - at_base AS DECIMAL(38,2))")).withColumn(
        "estimated_nav", F.expr("CAST(nav + net_flow AS DECIMAL(38,2))")
    )
    return estimate.join(rated, ["currency", "month_end"], "left").selectExpr(
        "fund_id", "month_end", "nav_id AS base_nav_id", "base_date", "net_flow", "estimated_nav",
        "CAST(fx_rate AS DECIMAL(18,6)) AS fx_rate",
        # Narrower factors keep all eight decimals of the product until it is rounded.
        "CAST(round(CAST(estimated_nav AS DECIMAL(19,2)) * CAST(fx_rate AS DECIMAL(18,6)), 2) AS DECIMAL(38,2)) AS estimated_nav_chf",
    )


def forecast_backtest(funds: DataFrame, cashflows: DataFrame, first: int = 2012, last: int = 2024) -> DataFrame:
    """Calls and distributions that the liquidity forecast would have expected for the year after each origin year, and what came.

    Funds of one strategy and one quarter of first close have the same age and the same peers throughout, so they are
    forecast as one cohort.  A peer cohort counts from the quarter in which it reaches the age in question.
    """
    quarter = "year({0}) * 4 + quarter({0}) - 1"
    dated = distinct_funds(funds).select(
        F.col("FundID").alias("fund_id"), F.col("Strategy").alias("strategy"), F.col("FundSizeCHFAtFinalClose").alias("size"),
        date_from_key("FirstCloseDateKey").alias("closed"),
    ).where("closed IS NOT NULL AND strategy IS NOT NULL").withColumn("start", F.expr(quarter.format("closed")))
    cohorts = dated.groupBy("strategy", "start").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
    moved = (
        current_cashflows(cashflows)
        .select(F.col("FundID").alias("fund_id"), date_from_key("DateKey").alias("day"), F.col("AmountCHF").alias("amount"))
        .groupBy("fund_id", F.expr(quarter.format("day")).alias("quarter"))
        .agg(F.sum(paid_in_part("amount")).alias("calls"), F.sum(distribution_part("amount")).alias("distributions"))
        .join(dated, "fund_id").groupBy("strategy", "start", "quarter")
        .agg(F.sum("calls").alias("calls"), F.sum("distributions").alias("distributions"))
    )
    final = last * 4 + 3
    lived = cohorts.where(f"start <= {final}").selectExpr("strategy", "start", "size", f"explode(sequence(start, {final})) AS quarter")
    lived = lived.join(moved, ["strategy", "start", "quarter"], "left").withColumn("age", F.expr("quarter - start"))
    ahead = cohorts.where(f"start <= {final}").selectExpr(
        "*", f"explode(sequence(greatest({first}, start div 4), {last}L)) AS origin_year"
    ).selectExpr("*", "origin_year * 4 + 3 AS known_to", "explode(sequence(origin_year * 4 + 4, origin_year * 4 + 7)) AS quarter")
    ahead = ahead.withColumn("age", F.expr("quarter - start"))
    measures = {"peer_size": F.col("size"), "peer_calls": F.col("calls"), "peer_distributions": F.col("distributions")}
    judged = cumulative_asof(ahead, lived, ["strategy", "age"], "known_to", "quarter", measures).where("peer_size <> 0")
    expected = "sum(CAST(size AS DOUBLE) * CAST(peer_{0} AS DOUBLE) / CAST(peer_size AS DOUBLE)) AS expected_{0}_chf"
    actual = "CAST(coalesce(sum({0}), 0) AS DECIMAL(38,2)) AS actual_{0}_chf"
    sums = ["sum(n) AS fund_quarters", *[e.format(c) for c in ("calls", "distributions") for e in (expected, actual)]]
    return judged.join(moved, ["strategy", "start", "quarter"], "left").groupBy(
        "strategy", F.col("origin_year").cast("int").alias("origin_year")
    ).agg(*[F.expr(s) for s in sums])
