"""Hand-computed cases for the rollup, the mart, the J-curve and rate-of-return inputs."""

import datetime as dt
from decimal import Decimal

import fixtures as fx
import pytest
from pyspark.sql import functions as F

from navline import jobs
from navline.operators.xirr import xirr


@pytest.fixture(scope="module")
def core(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("core"))
    flows = [
        fx.cashflow(1, 20200115, "-100", "-110"),
        fx.cashflow(1, 20200115, "-10", "-11", type_="FEE"),
        fx.cashflow(1, 20200331, "-90", "-99"),
        fx.cashflow(1, 20200801, "60", "55", type_="DISTRIBUTION"),
        fx.cashflow(1, 20210110, "200", "180", type_="DISTRIBUTION"),
    ]
    navs = [
        fx.valuation(11, 1, 20191231, "0", "0"),
        fx.valuation(12, 1, 20200331, "180", "198"),
        fx.valuation(13, 1, 20200930, "150", "165"),
        fx.valuation(14, 1, 20201231, "136.36", "150"),
    ]
    return fx.write_folder(spark, folder, {
        "funds": [fx.fund(1)], "cashflows": flows, "nav": navs,
        "date_dim": fx.calendar_rows(dt.date(2019, 12, 1), dt.date(2021, 3, 31)),
    })


def _by_nav(df, cols):
    return {r["nav_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_mart_core_case(spark, core):
    mart = jobs.mart_fund_quarterly_performance(spark, core)
    got = _by_nav(mart, ["cumulative_paid_in_chf", "cumulative_distributions_chf", "dpi", "rvpi", "tvpi",
                         "break_even_flag", "value_creation_chf"])
    D = Decimal
    assert got[11] == (D("0.00"), D("0.00"), None, None, None, 0, D("0.00"))
    assert got[12] == (D("220.00"), D("0.00"), D("0.000000"), D("0.900000"), D("0.900000"), 0, D("-22.00"))
    assert got[13] == (D("220.00"), D("55.00"), D("0.250000"), D("0.750000"), D("1.000000"), 1, D("0.00"))
    assert got[14] == (D("220.00"), D("55.00"), D("0.250000"), D("0.681818"), D("0.931818"), 0, D("-15.00"))
    sizes = _by_nav(mart, ["paid_in_pct_of_fund_size", "paid_in_pct_of_fund_size_chf"])
    assert sizes[12] == (D("0.200000"), D("0.200000"))


def test_legacy_value_creation_is_null_without_paid_in(spark, core):
    legacy = _by_nav(jobs.mart_performance_legacy(spark, core), ["value_creation_chf", "break_even_flag"])
    assert legacy[11] == (None, False)
    assert legacy[13] == (Decimal("0.00"), True)


def test_irr_input_rows_per_snapshot(spark, core):
    rows = jobs.irr_inputs(spark, core).groupBy("nav_id").count().collect()
    assert {r["nav_id"]: r["count"] for r in rows} == {11: 1, 12: 4, 13: 5, 14: 5}


def test_j_curve_native(spark, core):
    curve = jobs.j_curve(spark, core).orderBy("cashflow_date").collect()
    assert [r["cumulative_net_cashflow"] for r in curve] == [Decimal(x) for x in ("-110", "-200", "-140", "60")]


def test_snapshot_flows_sum_to_value_creation(spark, core):
    """Each snapshot's rate-of-return inputs sum to its CHF value creation."""
    sums = jobs.irr_inputs(spark, core).groupBy("nav_id").agg(F.sum("irr_cashflow_amount_chf").alias("s"))
    mart = jobs.mart_fund_quarterly_performance(spark, core).select("nav_id", "value_creation_chf")
    for r in sums.join(mart, "nav_id").collect():
        assert r["s"] == r["value_creation_chf"]


@pytest.fixture(scope="module")
def edges(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edges"))
    flows = [
        fx.cashflow(1, 20200230, "-50", "-50"),
        fx.cashflow(1, 20200115, "0", "0"),
        fx.cashflow(1, 20200116, "-5", "-5", cashflow_id=77),
        fx.cashflow(1, 20200116, "-5", "-5", cashflow_id=77),
        fx.cashflow(2, 20200115, "10", "10", type_="DISTRIBUTION"),
        fx.cashflow(3, 20200115, "-3", "-3"),
        fx.cashflow(3, 20200116, "1", "1", type_="DISTRIBUTION"),
        fx.cashflow(4, 20200115, "-8", "-8"),
        fx.cashflow(4, 20200115, "-9", "-9", cashflow_id=88, loaded=dt.datetime(2020, 1, 1)),
        fx.cashflow(4, 20200115, "-4", "-4", cashflow_id=88, loaded=dt.datetime(2020, 3, 1)),
        fx.cashflow(5, 20200231, "-6", "-6"),
    ]
    navs = [
        fx.valuation(21, 1, 20200331, "100", "100"),
        fx.valuation(22, 2, 20200331, "5", "5"),
        fx.valuation(23, 3, 20200331, "1", "1"),
        fx.valuation(24, 9, 20200331, "7", "7"),
        fx.valuation(25, 4, 20200331, "1", "1", loaded=dt.datetime(2020, 4, 1)),
        fx.valuation(25, 4, 20200331, "2", "2", loaded=dt.datetime(2020, 6, 1)),
    ]
    funds = [fx.fund(1), fx.fund(2, size="0", size_chf="0"), fx.fund(3), fx.fund(3), fx.fund(4)]
    return fx.write_folder(spark, folder, {
        "funds": funds, "cashflows": flows, "nav": navs,
        "date_dim": fx.calendar_rows(dt.date(2020, 1, 1), dt.date(2020, 12, 31)),
    })


def test_mart_edges(spark, edges):
    mart = jobs.mart_fund_quarterly_performance(spark, edges)
    assert mart.count() == 5
    got = _by_nav(mart, ["cumulative_paid_in", "fund_name", "paid_in_pct_of_fund_size", "dpi", "tvpi",
                         "break_even_flag", "nav_amount"])
    # The invalid key 20200230 counts in the mart (integer keys); the repeated id counts once.
    assert got[21][0] == Decimal("55.00")
    # Unknown fund: row kept, descriptors NULL.
    assert got[24][1] is None and got[24][2] is None
    # Fund size 0: fund-size ratio NULL; distribution without paid-in: multiples NULL, flag 0.
    assert got[22][2] is None and got[22][3] is None and got[22][5] == 0
    # A correction replaces the earlier delivery, and a restatement replaces its valuation.
    assert got[25][0] == Decimal("12.00") and got[25][6] == Decimal("2.00")


def test_identity_gap_of_one_millionth_passes(spark, edges):
    mart = jobs.mart_fund_quarterly_performance(spark, edges)
    row = mart.where("nav_id = 23").first()
    assert (row["dpi"], row["rvpi"], row["tvpi"]) == (Decimal("0.333333"), Decimal("0.333333"), Decimal("0.666667"))
    assert jobs.tvpi_identity(spark, edges).where("nav_id = 23").count() == 0


def test_parsed_dates_drop_invalid_keys(spark, edges):
    snaps = _by_nav(jobs.int_fund_performance_snapshots(spark, edges), ["cumulative_paid_in"])
    assert snaps[21] == (Decimal("5.00"),)
    curve = jobs.j_curve(spark, edges).where("fund_id = 1").orderBy(F.col("cashflow_date").asc_nulls_first()).collect()
    assert curve[0]["cashflow_date"] is None and curve[0]["net_cashflow_amount"] == Decimal("-50.00")


def test_milestones_keep_funds_without_dated_flows(spark, edges):
    rows = {r["fund_id"]: r for r in jobs.j_curve_milestones(spark, edges).collect()}
    assert set(rows) == {1, 2, 3, 4, 5}
    assert rows[5]["trough"] is None and rows[5]["trough_date"] is None
    assert rows[3]["trough"] == Decimal("-3.00") and rows[3]["recovery_date"] is None


def test_xirr_laws(spark):
    rows = [
        ("a", dt.date(2020, 1, 1), -1000.0), ("a", dt.date(2021, 12, 31), 1210.0),
        ("one_sign", dt.date(2020, 1, 1), -5.0), ("one_sign", dt.date(2021, 1, 1), -5.0),
        ("one_day", dt.date(2020, 1, 1), -5.0), ("one_day", dt.date(2020, 1, 1), 7.0),
    ]
    df = spark.createDataFrame(rows, "g string, d date, a double")
    got = {r["g"]: r["xirr"] for r in xirr(df, ["g"], "d", "a").collect()}
    assert got["a"] == pytest.approx(0.1, abs=1e-6)
    assert got["one_sign"] is None and got["one_day"] is None


def test_carried_interest_follows_the_waterfall(spark):
    """Made-up fund: 1000 paid in a year earlier, 8 % preferred return, 20 % carry."""
    import datetime as dt

    from navline.plans.outlook import carried_interest_accrual

    at = dt.datetime(2022, 1, 1)
    funds = spark.createDataFrame([(1, "0.08", "0.2")], "FundID long, PreferredReturnRate string, CarryRate string").selectExpr(
        "FundID", "CAST(PreferredReturnRate AS decimal(10,6)) AS PreferredReturnRate", "CAST(CarryRate AS decimal(10,6)) AS CarryRate"
    )
    flows = spark.createDataFrame([(1, 1, 20210101, -1000, at)], "CashflowID long, FundID long, DateKey int, Amount int, LoadedAt timestamp_ntz")
    values = spark.createDataFrame(
        [(k, 1, 20220101, nav, at) for k, nav in enumerate((1080, 1090, 1150))],
        "NAVID long, FundID long, ValuationDateKey int, NAV int, LoadedAt timestamp_ntz",
    )
    rows = carried_interest_accrual(
        values.withColumn("NAV", values["NAV"].cast("decimal(19,2)")), flows.withColumn("Amount", flows["Amount"].cast("decimal(19,2)")), funds
    ).collect()
    assert {r["nav_id"]: round(r["carried_interest"], 6) for r in rows} == {0: 0.0, 1: 10.0, 2: 30.0}
