"""Jobs whose result SQL cannot state exactly, checked against brute-force versions."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
import support
from pyspark.sql import functions as F

from navline import jobs
from navline.operators.rangejoin import bounded_pairs
from navline.plans import oracle_sql
from navline.sources.landing import violation_checks
from navline.sources.schemas import RAW_TABLES


def _npv(flows, r):
    return sum(a * (1.0 + r) ** (-t) for t, a in flows)


def _series(rows):
    """Netted (t, amount) per series from (key, date, amount) rows."""
    by_key = defaultdict(lambda: defaultdict(float))
    for key, day, amount in rows:
        if day is not None and amount is not None:
            by_key[key][day] += float(amount)
    out = {}
    for key, days in by_key.items():
        first = min(days)
        out[key] = [((d - first).days / 365.0, a) for d, a in sorted(days.items())]
    return out


def _check_rate(flows, rate):
    amounts = [a for _, a in flows]
    solvable = (
        any(a > 0 for a in amounts) and any(a < 0 for a in amounts) and len(flows) > 1
        and np.sign(_npv(flows, -0.99)) * np.sign(_npv(flows, 10.0)) <= 0
    )
    if not solvable:
        assert rate is None
        return
    assert rate is not None and -0.99 <= rate <= 10.0
    lo, hi = rate - 1e-6, rate + 1e-6
    assert np.sign(_npv(flows, lo)) * np.sign(_npv(flows, hi)) <= 0 or abs(_npv(flows, rate)) < 1e-3


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_xirr_by_snapshot_brackets_a_root(spark, folder):
    path = support.data_dir(folder)
    con = support.duck(path)
    inputs = con.sql(oracle_sql("irr_inputs")).fetchall()
    series = _series([(r[0], r[6], r[7]) for r in inputs])
    got = {r["nav_id"]: r["xirr"] for r in jobs.xirr_by_snapshot(spark, path).collect()}
    assert set(got) == {r[0] for r in inputs}
    for nav_id, rate in got.items():
        _check_rate(series.get(nav_id, []), rate)


def test_investor_xirr_brackets_a_root(spark):
    path = support.data_dir("odd")
    con = support.duck(path)
    flows = con.sql("""
        WITH ic AS (SELECT * FROM investor_cashflows QUALIFY row_number() OVER (PARTITION BY InvestorCashflowID ORDER BY 1) = 1),
        nv AS (SELECT * FROM nav QUALIFY row_number() OVER (PARTITION BY NAVID ORDER BY LoadedAt DESC) = 1),
        latest AS (SELECT FundID, ValuationDateKey, NAVCHF FROM nv QUALIFY row_number() OVER (PARTITION BY FundID ORDER BY ValuationDateKey DESC, NAVID DESC) = 1),
        cm AS (SELECT * FROM commitments QUALIFY row_number() OVER (PARTITION BY CommitmentID ORDER BY 1) = 1),
        pct AS (SELECT InvestorID, FundID, SUM(CommitmentPctOfFund) AS p FROM cm GROUP BY 1, 2),
        pairs AS (SELECT DISTINCT InvestorID, FundID FROM ic)
        SELECT InvestorID, FundID, try_strptime(CAST(DateKey AS VARCHAR), '%Y%m%d')::DATE, AmountCHF FROM ic
        WHERE DateKey BETWEEN 10000101 AND 99991231
        UNION ALL
        SELECT p.InvestorID, p.FundID, try_strptime(CAST(l.ValuationDateKey AS VARCHAR), '%Y%m%d')::DATE, l.NAVCHF * pct.p
        FROM pairs p JOIN pct USING (InvestorID, FundID) JOIN latest l ON l.FundID = p.FundID
    """).fetchall()
    series = _series([((r[0], r[1]), r[2], r[3]) for r in flows])
    got = {(r["investor_id"], r["fund_id"]): r["xirr"] for r in jobs.investor_xirr(spark, path).collect()}
    assert len(got) == support.scalar(con, "SELECT COUNT(*) FROM (SELECT DISTINCT InvestorID, FundID FROM investor_cashflows)")
    for key, rate in got.items():
        _check_rate(series.get(key, []), rate)


def test_approx_percentiles_are_group_members_near_their_rank(spark):
    path = support.data_dir("sf0.01")
    mart = jobs.mart_fund_quarterly_performance(spark, path).where(F.col("tvpi").isNotNull())
    groups = defaultdict(list)
    for r in mart.select("vintage_year", "strategy", "valuation_date_key", "tvpi").collect():
        groups[(r[0], r[1], r[2])].append(r[3])
    got = jobs.approx_tvpi_percentiles(spark, path).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r["vintage_year"], r["strategy"], r["valuation_date_key"])])
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, "percentile must be a member of the group"
            target = math.ceil(q * n)
            assert min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_contract_violations_match_a_direct_count(spark):
    path = support.data_dir("odd")
    con = support.duck(path)
    got = {(r["table_name"], r["column_name"], r["check"]): (r["rows_checked"], r["violations"])
           for r in jobs.raw_contract_violations(spark, path).collect()}
    for t in RAW_TABLES:
        total = support.scalar(con, f"SELECT COUNT(*) FROM {t.name}")
        for name, check, limit, _ in violation_checks(t):
            cond = f"{name} IS NULL" if check == "not_null" else f"length({name}) > {limit}"
            bad = support.scalar(con, f"SELECT COUNT(*) FROM {t.name} WHERE {cond}")
            assert got[(t.name, name, check)] == (total, bad)


def test_key_integrity_matches_a_direct_count(spark):
    path = support.data_dir("odd")
    con = support.duck(path)
    got = {(r["table_name"], r["check"]): r["violations"] for r in jobs.key_integrity(spark, path).collect()}
    for t in RAW_TABLES:
        dup = support.scalar(con, f"SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) n FROM {t.name} GROUP BY {t.key} HAVING n > 1)")
        assert got[(t.name, "dup_id")] == dup
    orphan = support.scalar(con, "SELECT COUNT(*) FROM cashflows c WHERE FundID IS NOT NULL AND FundID NOT IN (SELECT FundID FROM funds)")
    assert got[("cashflows", "orphan_fund")] == orphan
    grain = support.scalar(con, """SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) n, COUNT(DISTINCT NAVID) k FROM nav
                       GROUP BY FundID, ValuationDateKey HAVING k > 1)""")
    assert got[("nav", "dup_grain")] == grain


def test_bounded_pairs_split_hot_keys_exactly(spark):
    few = spark.createDataFrame([(k, b) for k in range(3) for b in (5, 50, 500)], "k int, bound int")
    many = spark.createDataFrame([(0 if i % 3 else i % 7, i, i % 600) for i in range(3000)], "k int, id int, at int")
    salted = bounded_pairs(few, many, "k", "bound", "at", spread_by=["id"], pairs_per_task=100)
    plain = few.join(many, (few.k == many.k) & (many.at <= few.bound)).select(few.k, "bound", "id", "at")
    assert sorted(salted.collect()) == sorted(plain.collect())


def test_asset_gross_irr_brackets_a_root(spark):
    path = support.data_dir("odd")
    con = support.duck(path)
    flows = con.sql("""
        WITH cf AS (SELECT * FROM cashflows QUALIFY row_number() OVER (PARTITION BY CashflowID ORDER BY LoadedAt DESC) = 1),
        last AS (SELECT * FROM asset_snapshots QUALIFY row_number() OVER (PARTITION BY AssetID ORDER BY ValuationDateKey DESC, AssetSnapshotID DESC) = 1)
        SELECT AssetID, CASE WHEN DateKey BETWEEN 10000101 AND 99991231 THEN try_strptime(CAST(DateKey AS VARCHAR), '%Y%m%d')::DATE END, AmountCHF
        FROM cf WHERE AssetID IS NOT NULL
        UNION ALL
        SELECT AssetID, try_strptime(CAST(ValuationDateKey AS VARCHAR), '%Y%m%d')::DATE, FairValueCHF FROM last
    """).fetchall()
    series = _series(flows)
    got = {r["asset_id"]: r["xirr"] for r in jobs.asset_gross_irr(spark, path).collect()}
    assert len(got) == support.scalar(con, "SELECT COUNT(DISTINCT AssetID) FROM assets")
    for asset, rate in got.items():
        _check_rate(series.get(asset, []), rate)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_pooled_returns_over_each_horizon(spark, folder):
    path = support.data_dir(folder)
    con = support.duck(path)
    day = "CASE WHEN {0} BETWEEN 10000101 AND 99991231 THEN try_strptime(CAST({0} AS VARCHAR), '%Y%m%d')::DATE END"
    newest = "SELECT * FROM {0} QUALIFY row_number() OVER (PARTITION BY {1} ORDER BY LoadedAt DESC) = 1"
    flows = con.sql(f"SELECT FundID, {day.format('DateKey')}, AmountCHF FROM ({newest.format('cashflows', 'CashflowID')})").fetchall()
    values = con.sql(f"SELECT FundID, ValuationDateKey, NAVCHF FROM ({newest.format('nav', 'NAVID')})").fetchall()
    pools = defaultdict(set)
    for fund, strategy, vintage in con.sql("SELECT DISTINCT FundID, Strategy, VintageYear FROM funds").fetchall():
        for pool in (("total", "all"), ("strategy", strategy), ("vintage", None if vintage is None else str(vintage))):
            pools[pool].add(fund)
    got = {(r["level"], r["group_value"], r["horizon"]): r for r in jobs.pooled_horizon_returns(spark, path).collect()}
    assert len(got) == 5 * len(pools)
    end = dt.date(2025, 12, 31)
    for (level, group, horizon), row in got.items():
        held = pools[level, group]
        start = None if horizon == "inception" else dt.date(2025 - int(horizon[:-1]), 12, 31)
        worth = lambda d: sum(v for f, k, v in values if f in held and d and k == int(d.strftime("%Y%m%d")) and v is not None)
        moved = [(0, d, a) for f, d, a in flows if f in held and d and a is not None and d <= end and (start is None or d > start)]
        assert (row["opening_nav_chf"], row["net_flow_chf"], row["closing_nav_chf"]) == (worth(start), sum(a for *_, a in moved), worth(end))
        series = _series([*moved, (0, start, -worth(start)), (0, end, worth(end))])
        _check_rate([(t, a) for t, a in series[0] if a], row["xirr"])
