"""Fund performance analytics built on the mart and the current cashflows.

Rate of return, J-curve milestones, NAV bridges, portfolio and cohort roll-ups,
peer rankings, currency exposure and cashflow breakdowns.  Every job is a
DataFrame plan: aggregates combine map-side, rankings are windows partitioned by
their peer group, and point-in-time sums reuse the cumulative as-of rollup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navline.functions.dates import date_from_key
from navline.functions.money import distribution_part, paid_in_part, safe_ratio, sum_or_zero
from navline.functions.text import currency_code
from navline.operators.asof import cumulative_asof
from navline.operators.current import current_cashflows, current_valuations, distinct_commitments
from navline.operators.rangejoin import DEFAULT_PAIRS_PER_TASK, bounded_pairs
from navline.operators.rank import sliced_rank
from navline.operators.xirr import xirr

REPORTING_DATE_KEY = 20251231


# Rate of return ------------------------------------------------------------

def xirr_by_snapshot(
    nav: DataFrame, cashflows: DataFrame, pairs_per_task: int = DEFAULT_PAIRS_PER_TASK
) -> DataFrame:
    """XIRR of each valuation's earlier CHF flows plus its NAV as a terminal flow.

    Flows are netted per fund and day before they are paired with valuations,
    so a valuation's series is bounded by the fund's active days, not its
    number of events.  The terminal NAV is netted with any flow on the
    valuation day.
    """
    snaps = current_valuations(nav).select(
        F.col("NAVID").alias("nav_id"),
        F.col("FundID").alias("fund_id"),
        date_from_key("ValuationDateKey").alias("valuation_date"),
        F.col("NAVCHF").alias("nav_amount_chf"),
    )
    daily = (
        current_cashflows(cashflows)
        .select(
            F.col("FundID").alias("fund_id"),
            date_from_key("DateKey").alias("event_date"),
            F.col("AmountCHF").alias("amount_chf"),
        )
        .where(F.col("fund_id").isNotNull() & F.col("event_date").isNotNull() & F.col("amount_chf").isNotNull())
        .groupBy("fund_id", "event_date")
        .agg(F.sum("amount_chf").alias("amount_chf"))
    )
    earlier = bounded_pairs(
        snaps.select("nav_id", "fund_id", "valuation_date"), daily, "fund_id", "valuation_date", "event_date",
        spread_by=["event_date"], pairs_per_task=pairs_per_task,
        counted=(nav.select(F.col("FundID").alias("fund_id")), cashflows.select(F.col("FundID").alias("fund_id"))),
    ).select("nav_id", "event_date", "amount_chf")
    terminal = snaps.select("nav_id", F.col("valuation_date").alias("event_date"), F.col("nav_amount_chf").alias("amount_chf"))
    rates = xirr(earlier.unionByName(terminal), ["nav_id"], "event_date", "amount_chf")
    return snaps.join(rates, "nav_id", "left").select("nav_id", "fund_id", "valuation_date", "xirr")


# J-curve -------------------------------------------------------------------

def j_curve_milestones(curve: DataFrame, mart: DataFrame) -> DataFrame:
    """Trough, its date, the first later recovery to >= 0 and the first break-even valuation per fund."""
    known = F.col("cashflow_date").isNotNull() & F.col("cumulative_net_cashflow").isNotNull()
    lowest = F.min(F.when(known, F.struct("cumulative_net_cashflow", "cashflow_date"))).over(Window.partitionBy("fund_id"))
    milestones = (
        curve.where(F.col("fund_id").isNotNull())
        .select("fund_id", "cashflow_date", "cumulative_net_cashflow", lowest.alias("lowest"))
        .groupBy("fund_id")
        .agg(
            F.first("lowest.cumulative_net_cashflow").cast("decimal(38,2)").alias("trough"),
            F.first("lowest.cashflow_date").alias("trough_date"),
            F.min(F.expr("CASE WHEN cashflow_date > lowest.cashflow_date AND cumulative_net_cashflow >= 0 THEN cashflow_date END"))
            .alias("recovery_date"),
        )
    )
    break_even = (
        mart.where(F.col("break_even_flag") == 1)
        .groupBy("fund_id")
        .agg(F.min("valuation_date").alias("first_break_even_date"))
    )
    return milestones.join(break_even, "fund_id", "left")


# Bridges and roll-ups --------------------------------------------------------

def nav_bridge(mart: DataFrame) -> DataFrame:
    """Opening NAV, period calls and distributions, value change and closing NAV per valuation."""
    previous = Window.partitionBy("fund_id").orderBy(
        F.col("valuation_date_key").asc_nulls_first(), F.col("nav_id").asc_nulls_first()
    )
    opening = F.coalesce(F.lag("nav_amount").over(previous), F.lit(0)).cast("decimal(38,2)")
    prior_paid = F.coalesce(F.lag("cumulative_paid_in").over(previous), F.lit(0))
    prior_dist = F.coalesce(F.lag("cumulative_distributions").over(previous), F.lit(0))
    bridged = mart.select(
        "nav_id",
        "fund_id",
        "valuation_date_key",
        opening.alias("opening_nav"),
        (F.col("cumulative_paid_in") - prior_paid).cast("decimal(38,2)").alias("period_paid_in"),
        (F.col("cumulative_distributions") - prior_dist).cast("decimal(38,2)").alias("period_distributions"),
        F.col("nav_amount").alias("closing_nav"),
    )
    return bridged.select(
        "nav_id", "fund_id", "valuation_date_key", "opening_nav", "period_paid_in", "period_distributions",
        (F.col("closing_nav") - F.col("opening_nav") - F.col("period_paid_in") + F.col("period_distributions"))
        .cast("decimal(38,2)")
        .alias("value_change"),
        "closing_nav",
    )


def _pooled(df: DataFrame) -> list:
    return [
        F.countDistinct("fund_id").alias("fund_count"),
        sum_or_zero("cumulative_paid_in_chf").alias("paid_in_chf"),
        sum_or_zero("cumulative_distributions_chf").alias("distributions_chf"),
        sum_or_zero("nav_amount_chf").alias("nav_chf"),
    ]


def portfolio_overview(mart: DataFrame, as_of: int = REPORTING_DATE_KEY) -> DataFrame:
    """CHF roll-up at one valuation date by strategy and vintage, with strategy subtotals and a total."""
    rolled = (
        mart.where(F.col("valuation_date_key") == F.lit(as_of))
        .rollup("strategy", "vintage_year")
        .agg(*_pooled(mart), F.grouping_id().alias("_level"))
    )
    level = (
        F.when(F.col("_level") == 0, F.lit("strategy_vintage"))
        .when(F.col("_level") == 1, F.lit("strategy"))
        .otherwise(F.lit("total"))
    )
    return rolled.select(
        level.alias("level"),
        "strategy",
        "vintage_year",
        "fund_count",
        "paid_in_chf",
        "distributions_chf",
        "nav_chf",
        safe_ratio("distributions_chf", "paid_in_chf").alias("dpi"),
        safe_ratio("nav_chf", "paid_in_chf").alias("rvpi"),
        safe_ratio("distributions_chf + nav_chf", "paid_in_chf").alias("tvpi"),
    )


FUND_ATTRIBUTES = ("geography", "sub_strategy", "sector_focus", "manager", "domicile", "fund_status", "base_currency")


def portfolio_by_attribute(mart: DataFrame, attributes: tuple[str, ...] = FUND_ATTRIBUTES) -> DataFrame:
    """CHF roll-up at every valuation date by each value of each fund attribute; NULL is a value of its own."""
    values = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("attribute_value")) for a in attributes])
    pooled = (
        mart.select(
            "valuation_date_key", "fund_id", "cumulative_paid_in_chf", "cumulative_distributions_chf", "nav_amount_chf",
            F.inline(values),
        )
        .groupBy("valuation_date_key", "attribute", "attribute_value")
        .agg(*_pooled(mart))
    )
    return pooled.select(
        "*",
        safe_ratio("distributions_chf", "paid_in_chf").alias("dpi"),
        safe_ratio("nav_chf", "paid_in_chf").alias("rvpi"),
        safe_ratio("distributions_chf + nav_chf", "paid_in_chf").alias("tvpi"),
    )


def vintage_cohort_curves(mart: DataFrame) -> DataFrame:
    """Pooled DPI and TVPI per vintage year at every valuation quarter."""
    pooled = mart.groupBy("vintage_year", "valuation_date_key").agg(*_pooled(mart))
    return pooled.select(
        "vintage_year",
        "valuation_date_key",
        "fund_count",
        "paid_in_chf",
        "distributions_chf",
        "nav_chf",
        safe_ratio("distributions_chf", "paid_in_chf").alias("dpi"),
        safe_ratio("distributions_chf + nav_chf", "paid_in_chf").alias("tvpi"),
    )


def tvpi_peer_quartiles(mart: DataFrame, as_of: int = REPORTING_DATE_KEY) -> DataFrame:
    """Rank and quartile of each fund's TVPI among funds of its vintage and strategy."""
    rows = mart.where((F.col("valuation_date_key") == F.lit(as_of)) & F.col("tvpi").isNotNull()).select(
        "nav_id", "fund_id", "vintage_year", "strategy", "tvpi"
    )
    out = sliced_rank(rows, ["vintage_year", "strategy"], "tvpi", "peer_rank", count_col="peer_count").select(
        "nav_id", "fund_id", "vintage_year", "strategy", "tvpi", F.col("peer_rank").cast("int").alias("peer_rank"),
        "peer_count",
    )
    return out.withColumn("quartile", F.ceil(F.lit(4) * F.col("peer_rank") / F.col("peer_count")).cast("int"))


def approx_tvpi_percentiles(mart: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of TVPI per vintage, strategy and valuation quarter.

    ``percentile_approx`` keeps a bounded quantile summary per group that merges
    map-side, so no group is ever sorted in full; returned values are members of
    the group.
    """
    rows = mart.where(F.col("tvpi").isNotNull())
    return rows.groupBy("vintage_year", "strategy", "valuation_date_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("tvpi", 0.25, accuracy).alias("p25"),
        F.percentile_approx("tvpi", 0.5, accuracy).alias("p50"),
        F.percentile_approx("tvpi", 0.75, accuracy).alias("p75"),
    )


def top_funds_by_tvpi(mart: DataFrame, as_of: int = REPORTING_DATE_KEY, k: int = 10) -> DataFrame:
    """The ``k`` funds with the highest TVPI in each strategy at ``as_of``."""
    order = Window.partitionBy("strategy").orderBy(F.col("tvpi").desc(), F.col("fund_id").asc(), F.col("nav_id").asc())
    rows = mart.where((F.col("valuation_date_key") == F.lit(as_of)) & F.col("tvpi").isNotNull())
    return (
        rows.withColumn("position", F.row_number().over(order))
        .where(F.col("position") <= k)
        .select("strategy", "position", "nav_id", "fund_id", "fund_name", "tvpi", "dpi")
    )


def currency_exposure(mart: DataFrame, as_of: int = REPORTING_DATE_KEY) -> DataFrame:
    """CHF NAV and unfunded exposure per fund currency, with each currency's share of NAV.

    The share divides by the total over the aggregated currency rows (one row
    per currency code), so the window that forms the total sees only those rows.
    """
    by_currency = (
        mart.where(F.col("valuation_date_key") == F.lit(as_of))
        .groupBy(currency_code("currency").alias("currency"))
        .agg(
            F.countDistinct("fund_id").alias("fund_count"),
            sum_or_zero("nav_amount_chf").alias("nav_chf"),
            sum_or_zero("unfunded_commitment_chf").alias("unfunded_chf"),
        )
    )
    with_total = by_currency.withColumn("_total", F.sum("nav_chf").over(Window.partitionBy()))
    return with_total.select(
        "currency", "fund_count", "nav_chf", "unfunded_chf", safe_ratio("nav_chf", "_total").alias("share_of_nav")
    )


# Cashflow breakdowns ---------------------------------------------------------

def _flow_sums() -> list:
    return [
        F.count(F.lit(1)).alias("flow_count"),
        sum_or_zero(paid_in_part("Amount")).alias("paid_in"),
        sum_or_zero(distribution_part("Amount")).alias("distributions"),
        sum_or_zero(paid_in_part("AmountCHF")).alias("paid_in_chf"),
        sum_or_zero(distribution_part("AmountCHF")).alias("distributions_chf"),
    ]


def cashflows_by_date_role(cashflows: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Quarterly paid-in and distributions per fund, dated by transaction, notice or due date.

    Each current flow becomes three (role, key) rows; the keys are looked up in
    the calendar, a fixed-size table that Spark broadcasts by its measured size.
    """
    flows = current_cashflows(cashflows).select(
        F.col("FundID").alias("fund_id"),
        "Amount",
        "AmountCHF",
        F.explode(
            F.array(
                F.struct(F.lit("transaction").alias("role"), F.col("DateKey").alias("key")),
                F.struct(F.lit("notice").alias("role"), F.col("NoticeDateKey").alias("key")),
                F.struct(F.lit("due").alias("role"), F.col("DueDateKey").alias("key")),
            )
        ).alias("_r"),
    ).select("fund_id", "Amount", "AmountCHF", "_r.role", "_r.key")
    calendar = date_dim.select(F.col("DateKey").alias("key"), F.col("YearQuarter").alias("year_quarter")).dropDuplicates(["key"])
    placed = flows.join(calendar, "key", "left")
    return placed.groupBy("role", "fund_id", "year_quarter").agg(*_flow_sums())


CASHFLOW_TYPES = {"call_chf": "CALL", "fee_chf": "FEE", "expense_chf": "EXPENSE", "distribution_chf": "DISTRIBUTION"}


def cashflow_type_pivot(cashflows: DataFrame) -> DataFrame:
    """Yearly signed CHF flows per fund pivoted into fixed type columns plus ``other_chf``."""
    flows = current_cashflows(cashflows).where(F.col("FundID").isNotNull()).select(
        F.col("FundID").alias("fund_id"), F.year(date_from_key("DateKey")).alias("year"), "Type", "AmountCHF"
    )
    known = list(CASHFLOW_TYPES.values())
    sums = [sum_or_zero(F.when(F.col("Type") == F.lit(t), F.col("AmountCHF"))).alias(name) for name, t in CASHFLOW_TYPES.items()]
    other = sum_or_zero(F.when(~F.col("Type").isin(*known) | F.col("Type").isNull(), F.col("AmountCHF"))).alias("other_chf")
    return flows.groupBy("fund_id", "year").agg(*sums, other)


def fee_load_by_fund(cashflows: DataFrame) -> DataFrame:
    """CHF fees and expenses per fund against its total CHF paid-in."""
    flows = current_cashflows(cashflows).where(F.col("FundID").isNotNull())
    agg = flows.groupBy(F.col("FundID").alias("fund_id")).agg(
        (-sum_or_zero(F.when(F.col("Type") == "FEE", F.col("AmountCHF")))).cast("decimal(38,2)").alias("fees_chf"),
        (-sum_or_zero(F.when(F.col("Type") == "EXPENSE", F.col("AmountCHF")))).cast("decimal(38,2)").alias("expenses_chf"),
        sum_or_zero(paid_in_part("AmountCHF")).alias("paid_in_chf"),
    )
    return agg.select(
        "fund_id", "fees_chf", "expenses_chf", "paid_in_chf",
        safe_ratio("fees_chf + expenses_chf", "paid_in_chf").alias("fee_share"),
    )


# Reconciliations -------------------------------------------------------------

def unfunded_reconciliation(mart: DataFrame, commitments: DataFrame) -> DataFrame:
    """Reported unfunded commitment beside commitments in force minus cumulative paid-in."""
    comms = distinct_commitments(commitments).select(
        F.col("FundID").alias("fund_id"), F.col("CommitmentDateKey").alias("commitment_key"), "CommitmentAmount"
    )
    snaps = mart.select("nav_id", "fund_id", "valuation_date_key", "valuation_date", "cumulative_paid_in",
                        "unfunded_commitment")
    rolled = cumulative_asof(
        snaps, comms, "fund_id", "valuation_date_key", "commitment_key", {"committed": F.col("CommitmentAmount")}
    )
    computed = (F.col("committed") - F.col("cumulative_paid_in")).cast("decimal(38,2)")
    return rolled.select(
        "nav_id", "fund_id", "valuation_date", "committed", "cumulative_paid_in",
        computed.alias("computed_unfunded"),
        F.col("unfunded_commitment").alias("reported_unfunded"),
        (F.col("unfunded_commitment") - computed).cast("decimal(38,2)").alias("difference"),
    )


def late_cashflow_impact(
    nav: DataFrame, cashflows: DataFrame, pairs_per_task: int = DEFAULT_PAIRS_PER_TASK
) -> DataFrame:
    """Valuations that missed flows dated on or before them but delivered after them, sized in CHF.

    Each flow is paired only with the valuations of its fund dated on or after
    it; a fund has a calendar-bounded number of valuations (quarters), so the
    pairs grow linearly with flows and hot funds are split over tasks.
    """
    snaps = current_valuations(nav).select(
        F.col("NAVID").alias("nav_id"), F.col("FundID").alias("fund_id"),
        F.col("ValuationDateKey").alias("valuation_date_key"), F.col("LoadedAt").alias("nav_loaded_at"),
    )
    flows = current_cashflows(cashflows).select(
        "CashflowID", F.col("FundID").alias("fund_id"), F.col("DateKey").alias("flow_key"),
        F.col("LoadedAt").alias("flow_loaded_at"), "AmountCHF",
    )
    pairs = bounded_pairs(
        snaps, flows, "fund_id", "valuation_date_key", "flow_key", spread_by=["CashflowID"], pairs_per_task=pairs_per_task,
        counted=(nav.select(F.col("FundID").alias("fund_id")), cashflows.select(F.col("FundID").alias("fund_id"))),
    ).where(F.col("flow_loaded_at") > F.col("nav_loaded_at"))
    return pairs.groupBy("nav_id", "fund_id", "valuation_date_key").agg(
        F.count(F.lit(1)).alias("late_flow_count"),
        sum_or_zero(paid_in_part("AmountCHF")).alias("late_paid_in_chf"),
        sum_or_zero(distribution_part("AmountCHF")).alias("late_distributions_chf"),
    )

