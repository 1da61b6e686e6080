"""Portfolio-asset jobs: gross multiples and rates of return, realisations and how they compare with the books,
holdings by phase of the fund's life, snapshot gaps and the reconciliation of fund NAV with the fair value of its assets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navline.functions.dates import date_from_key
from navline.functions.money import safe_ratio
from navline.operators.current import (
    current_cashflows, current_valuations, distinct_asset_snapshots, distinct_by_key, distinct_funds,
)
from navline.operators.nearest import nearest_earlier
from navline.operators.overlap import overlapping
from navline.operators.xirr import xirr


def asset_moic(asset_snapshots: DataFrame, assets: DataFrame) -> DataFrame:
    """(proceeds + fair value) / invested per asset snapshot, native and CHF, beside the reported multiple."""
    names = distinct_by_key(assets, "AssetID").select("AssetID", F.col("AssetName").alias("asset_name"))
    snaps = distinct_asset_snapshots(asset_snapshots)
    return snaps.join(names, "AssetID", "left").select(
        F.col("AssetSnapshotID").alias("asset_snapshot_id"),
        F.col("AssetID").alias("asset_id"),
        F.col("FundID").alias("fund_id"),
        "asset_name",
        date_from_key("ValuationDateKey").alias("valuation_date"),
        safe_ratio("CumulativeProceeds + FairValue", "CumulativeInvested").alias("gross_moic"),
        safe_ratio("CumulativeProceedsCHF + FairValueCHF", "CumulativeInvestedCHF").alias("gross_moic_chf"),
        F.col("GrossMOIC").alias("reported_moic"),
    )


def asset_realizations(assets: DataFrame, asset_snapshots: DataFrame) -> DataFrame:
    """Exited assets with holding period and the realised multiple of their last snapshot."""
    last = asset_snapshots.groupBy("AssetID").agg(
        F.max_by(
            F.struct("CumulativeProceeds", "FairValue", "CumulativeInvested"),
            F.struct("ValuationDateKey", "AssetSnapshotID"),
        ).alias("_last")
    )
    exited = distinct_by_key(assets, "AssetID").where(F.col("ExitDateKey").isNotNull())
    joined = exited.join(last, "AssetID", "left")
    entry, exit_ = date_from_key("EntryDateKey"), date_from_key("ExitDateKey")
    return joined.select(
        F.col("AssetID").alias("asset_id"),
        F.col("FundID").alias("fund_id"),
        entry.alias("entry_date"),
        exit_.alias("exit_date"),
        F.datediff(exit_, entry).cast("int").alias("holding_days"),
        F.col("EntryCost").alias("entry_cost"),
        safe_ratio("_last.CumulativeProceeds + _last.FairValue", "_last.CumulativeInvested").alias(
            "realized_moic"
        ),
    )


def asset_snapshot_gaps(asset_snapshots: DataFrame) -> DataFrame:
    """Quarter ends strictly between an asset's first and last snapshot that have no snapshot.

    Candidate quarter ends come from ``sequence`` over each asset's month range,
    a calendar-bounded expansion per asset.
    """
    reported = asset_snapshots.select("AssetID", "FundID", date_from_key("ValuationDateKey").alias("day")).where(
        F.col("day").isNotNull()
    )
    spans = reported.groupBy("AssetID").agg(
        F.min("day").alias("_first"), F.max("day").alias("_last"), F.min("FundID").alias("fund_id")
    )
    months = spans.select(
        "AssetID", "fund_id", "_first", "_last",
        F.explode(F.sequence(F.trunc("_first", "month"), F.trunc("_last", "month"), F.expr("interval 1 month"))).alias("_m"),
    )
    quarter_ends = months.select(
        "AssetID", "fund_id", "_first", "_last", F.last_day("_m").alias("missing_valuation_date")
    ).where(
        F.month("missing_valuation_date").isin(3, 6, 9, 12)
        & (F.col("missing_valuation_date") > F.col("_first"))
        & (F.col("missing_valuation_date") < F.col("_last"))
    )
    present = reported.select("AssetID", F.col("day").alias("missing_valuation_date")).distinct()
    return quarter_ends.join(present, ["AssetID", "missing_valuation_date"], "left_anti").select(
        F.col("AssetID").alias("asset_id"), "fund_id", "missing_valuation_date"
    )


def asset_vs_fund_nav(nav: DataFrame, asset_snapshots: DataFrame) -> DataFrame:
    """Each current valuation beside the summed fair value of its fund's asset snapshots that quarter."""
    fair = distinct_asset_snapshots(asset_snapshots).groupBy("FundID", "ValuationDateKey").agg(
        F.count(F.lit(1)).alias("asset_count"), F.sum("FairValue").alias("asset_fair_value")
    )
    vals = current_valuations(nav).select("NAVID", "FundID", "ValuationDateKey", "NAV")
    joined = vals.join(fair, ["FundID", "ValuationDateKey"], "left")
    fv = F.coalesce(F.col("asset_fair_value"), F.lit(0)).cast("decimal(38,2)")
    return joined.select(
        F.col("NAVID").alias("nav_id"),
        F.col("FundID").alias("fund_id"),
        F.col("ValuationDateKey").alias("valuation_date_key"),
        F.col("NAV").alias("nav_amount"),
        F.coalesce(F.col("asset_count"), F.lit(0)).cast("bigint").alias("asset_count"),
        fv.alias("asset_fair_value"),
        (F.col("NAV") - fv).cast("decimal(38,2)").alias("gap"),
        safe_ratio("CAST(coalesce(asset_fair_value, 0) AS decimal(38,2))", "NAV").alias("coverage"),
    )



def asset_gross_irr(cashflows: DataFrame, asset_snapshots: DataFrame, assets: DataFrame) -> DataFrame:
    """Gross rate of return per asset: its current CHF cashflows plus its latest CHF fair value.

    Flows are the current cashflows tagged with the asset (negative = invested,
    positive = proceeds), dated by their parsed DateKey; the terminal flow is the
    fair value of the asset's newest snapshot (greatest ValuationDateKey, then
    AssetSnapshotID) on its valuation date.  One row per asset; NULL when the
    flows do not bracket a root in [-0.99, 10].
    """
    flows = current_cashflows(cashflows).where(F.col("AssetID").isNotNull()).select(
        "AssetID", date_from_key("DateKey").alias("day"), F.col("AmountCHF").alias("amount")
    )
    latest = asset_snapshots.groupBy("AssetID").agg(
        F.max_by(F.struct("ValuationDateKey", "FairValueCHF"), F.struct("ValuationDateKey", "AssetSnapshotID")).alias("_last")
    )
    terminal = latest.select(
        "AssetID", date_from_key("_last.ValuationDateKey").alias("day"), F.col("_last.FairValueCHF").alias("amount")
    )
    rates = xirr(flows.unionByName(terminal), ["AssetID"], "day", "amount")
    return (
        distinct_by_key(assets, "AssetID")
        .join(rates, "AssetID", "left")
        .select(F.col("AssetID").alias("asset_id"), F.col("FundID").alias("fund_id"), "xirr")
    )


def exit_uplift(assets: DataFrame, asset_snapshots: DataFrame, days_before: int = 90) -> DataFrame:
    """Proceeds of each exited asset against its last fair value at least ``days_before`` days before the exit.

    A valuation close to the exit already knows the price, so the mark is the newest snapshot up to ``days_before`` days
    earlier.  What came in since then is the difference in cumulative proceeds to the newest snapshot from the exit on.
    """
    snaps = asset_snapshots.select("AssetID", "AssetSnapshotID", "FairValue", "CumulativeProceeds", date_from_key("ValuationDateKey").alias("day"))
    figures, newest = F.struct("day", "FairValue", "CumulativeProceeds"), F.col("AssetSnapshotID")
    exits = distinct_by_key(assets, "AssetID").select("AssetID", "FundID", date_from_key("ExitDateKey").alias("exit_date"))
    exits = exits.where("exit_date IS NOT NULL").withColumn("mark_by", F.date_sub("exit_date", days_before))
    marked = nearest_earlier(exits, snaps, ["AssetID"], "mark_by", "day", figures, newest, "mark")
    last = snaps.where("day IS NOT NULL").groupBy("AssetID").agg(F.max_by(figures, F.struct("day", "AssetSnapshotID")).alias("last"))
    joined = marked.join(last, "AssetID", "left")
    proceeds = "CASE WHEN last.day >= exit_date THEN last.CumulativeProceeds - mark.CumulativeProceeds END"
    return joined.selectExpr(
        "AssetID AS asset_id", "FundID AS fund_id", "exit_date", "mark.day AS mark_date", "mark.FairValue AS mark_fair_value",
        f"CAST({proceeds} AS DECIMAL(38,2)) AS exit_proceeds",
    ).withColumn("uplift", safe_ratio("exit_proceeds - mark_fair_value", "mark_fair_value"))


PHASES = ("before first close", "investment period", "harvest", "past term")


def assets_by_fund_phase(assets: DataFrame, funds: DataFrame, until: str = "2025-12-31") -> DataFrame:
    """The days that each asset was held in every phase of its fund's life, up to and including ``until``.

    A phase ends the day before the next one starts: at the first close, after the investment period and after the
    fund's life, both counted in years from the first close.
    """
    entry, exit_ = date_from_key("EntryDateKey"), date_from_key("ExitDateKey")
    held = distinct_by_key(assets, "AssetID").where((exit_.isNotNull() | F.col("ExitDateKey").isNull())).select(
        "AssetID", "FundID", "EntryCostCHF", entry.alias("bought"),
        F.least(F.date_sub(exit_, 1), F.lit(until).cast("date")).alias("held_to"),
    )
    span = held.where("bought <= held_to").groupBy("FundID").agg(F.min("bought").alias("first"), F.max("held_to").alias("last"))
    closed = date_from_key("FirstCloseDateKey")
    lives = distinct_funds(funds).select(
        "FundID", closed.alias("_1"), F.add_months(closed, F.col("InvestmentPeriodYears") * 12).alias("_2"),
        F.add_months(closed, F.col("FundLifeYears") * 12).alias("_3"),
    ).where("_1 IS NOT NULL").join(span, "FundID")
    starts = ["first", "_1", "greatest(_1, _2)", "greatest(_1, _2, _3)"]
    ends = [f"date_sub({s}, 1)" for s in starts[1:]] + ["last"]
    each = ", ".join(
        f"struct('{p}' AS phase, greatest(first, {a}) AS phase_from, least(last, {b}) AS phase_to)" for p, a, b in zip(PHASES, starts, ends)
    )
    phases = lives.selectExpr("FundID", f"inline(array({each}))")
    both = overlapping(held, phases, ["FundID"], ("bought", "held_to"), ("phase_from", "phase_to"))
    return both.selectExpr(
        "AssetID AS asset_id", "phase", "FundID AS fund_id", "from_date", "to_date", "datediff(to_date, from_date) + 1 AS days",
        "from_date = bought AS bought_in_phase", "EntryCostCHF AS entry_cost_chf",
    )


def manager_track_record(funds: DataFrame, assets: DataFrame, asset_snapshots: DataFrame) -> DataFrame:
    """Each manager's deals by their newest snapshots: capital in and out, losses, and how much hangs on the best deal."""
    figures = F.struct("CumulativeInvestedCHF", "CumulativeProceedsCHF", "FairValueCHF")
    newest = asset_snapshots.groupBy("AssetID").agg(F.max_by(figures, F.struct("ValuationDateKey", "AssetSnapshotID")).alias("s"))
    deals = distinct_by_key(assets, "AssetID").select("AssetID", "FundID", "ExitDateKey").join(newest, "AssetID").selectExpr(
        "FundID", "ExitDateKey", "s.CumulativeInvestedCHF AS invested", "s.CumulativeProceedsCHF + s.FairValueCHF AS value",
        "s.CumulativeProceedsCHF + s.FairValueCHF - s.CumulativeInvestedCHF AS gain",
    )
    per_manager = deals.join(distinct_funds(funds).select("FundID", "Manager"), "FundID").groupBy("Manager").agg(
        F.countDistinct("FundID").alias("fund_count"), F.count(F.lit(1)).alias("deal_count"), F.count("ExitDateKey").alias("exited_count"),
        F.expr("CAST(sum(invested) AS DECIMAL(38,2))").alias("invested_chf"), F.expr("CAST(sum(value) AS DECIMAL(38,2))").alias("value_chf"),
        F.expr("CAST(sum(greatest(-gain, 0)) AS DECIMAL(38,2))").alias("losses"),
        F.expr("CAST(sum(greatest(gain, 0)) AS DECIMAL(38,2))").alias("gains"), F.max("gain").alias("best"),
    )
    return per_manager.select(
        F.col("Manager").alias("manager"), "fund_count", "deal_count", "exited_count", "invested_chf", "value_chf",
        safe_ratio("value_chf", "invested_chf").alias("gross_moic"), safe_ratio("losses", "invested_chf").alias("loss_ratio"),
        safe_ratio("best", "gains").alias("best_deal_share"),
    )
