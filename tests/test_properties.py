"""Properties of the core operators on generated inputs, checked against brute force."""

from collections import defaultdict
from decimal import Decimal

import fixtures
import pytest
import support
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from navline import jobs
from navline.operators.asof import cumulative_asof
from navline.operators.rangejoin import bounded_pairs
from navline.operators.rank import sliced_rank

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

flows_strategy = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(0, 3)),
        st.one_of(st.none(), st.integers(0, 20)),
        st.one_of(st.none(), st.integers(-500, 500)),
    ),
    max_size=40,
)
snaps_strategy = st.lists(
    st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(0, 20))), min_size=1, max_size=12
)


@SETTINGS
@given(flows=flows_strategy, snaps=snaps_strategy)
def test_rollup_equals_the_inclusive_join(spark, flows, snaps):
    flow_df = spark.createDataFrame(
        [(k, d, None if a is None else Decimal(a)) for k, d, a in flows] or [(None, None, None)],
        "k int, d int, a decimal(19,2)",
    )
    snap_rows = [(i, k, d) for i, (k, d) in enumerate(snaps)]
    snap_df = spark.createDataFrame(snap_rows, "id int, k int, d int")
    out = cumulative_asof(snap_df, flow_df, "k", "d", "d", {"total": F.col("a")})
    got = {r["id"]: r["total"] for r in out.collect()}
    for i, k, d in snap_rows:
        expected = sum(
            (Decimal(a) for fk, fd, a in flows if fk == k and fd is not None and d is not None and fd <= d and a is not None),
            Decimal(0),
        )
        assert got[i] == expected


def test_cumulative_sums_never_fall_and_net_is_their_difference(spark):
    mart = jobs.mart_fund_quarterly_performance(spark, support.data_dir("odd"))
    w = Window.partitionBy("fund_id").orderBy("valuation_date_key", "nav_id")
    falls = mart.select(
        (F.col("cumulative_paid_in_chf") < F.lag("cumulative_paid_in_chf").over(w)).alias("p_falls"),
        (F.col("cumulative_distributions_chf") < F.lag("cumulative_distributions_chf").over(w)).alias("d_falls"),
        (F.col("cumulative_net_cashflow") != F.col("cumulative_distributions") - F.col("cumulative_paid_in")).alias("bad_net"),
    )
    assert falls.where("p_falls OR d_falls OR bad_net").count() == 0


def test_allocations_sum_exactly_to_each_flow(spark):
    path = support.data_dir("odd")
    allocations = jobs.allocate_to_investors(spark, path).groupBy("cashflow_id").agg(F.sum("allocated_amount").alias("s"))
    flows = jobs.fact_cashflows(spark, path).select("cashflow_id", "amount")
    mismatched = allocations.join(flows, "cashflow_id").where(F.col("s") != F.col("amount"))
    assert mismatched.count() == 0


@SETTINGS
@given(
    keys=st.lists(st.integers(0, 2), min_size=1, max_size=60),
    bounds=st.lists(st.integers(0, 30), min_size=1, max_size=6),
    per_task=st.integers(1, 8),
)
def test_pairs_split_by_any_threshold_equal_the_plain_join(spark, keys, bounds, per_task):
    many = spark.createDataFrame([(k, i, (i * 7) % 31) for i, k in enumerate(keys)], "k int, id int, at int")
    few = spark.createDataFrame([(k, b) for k in range(3) for b in bounds], "k int, bound int")
    salted = bounded_pairs(few, many, "k", "bound", "at", spread_by=["id"], pairs_per_task=per_task)
    expected = defaultdict(int)
    for k, b in [(k, b) for k in range(3) for b in bounds]:
        for i, mk in enumerate(keys):
            if mk == k and (i * 7) % 31 <= b:
                expected[(k, b, i)] += 1
    got = defaultdict(int)
    for r in salted.collect():
        got[(r["k"], r["bound"], r["id"])] += 1
    assert got == expected


commitments_strategy = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(1, 2)), st.one_of(st.none(), st.integers(0, 6))),
    max_size=40,
)


@SETTINGS
@given(rows=commitments_strategy)
def test_sliced_commitment_rank_equals_brute_force(spark, rows):
    """Ranks from range slices equal 1 + the number of larger amounts in the same fund, with
    ties sharing a rank and NULL amounts after all others; small amounts force many ties."""
    from navline.plans.investors import commitment_investor_ranks

    comms = [
        fixtures.commitment(i, f, i, 20200101, "0", CommitmentAmount=None if a is None else Decimal(a))
        for i, (f, a) in enumerate(rows)
    ]
    investors = [dict(InvestorID=i, InvestorCode=f"I{i}", InvestorName=f"Investor {i}") for i in range(len(rows))]
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = {
            r["commitment_id"]: r["investor_rank"]
            for r in commitment_investor_ranks(
                fixtures.frame(spark, "commitments", comms), fixtures.frame(spark, "investors", investors)
            ).collect()
        }
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    expected = {}
    for i, (f, a) in enumerate(rows):
        same_fund = [b for g, b in rows if g == f]
        if a is None:
            expected[i] = 1 + sum(b is not None for b in same_fund)
        else:
            expected[i] = 1 + sum(b is not None and b > a for b in same_fund)
    assert got == expected


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_sliced_rank_equals_the_window_rank_on_many_rows(spark, coalesce):
    """240,000 rows, a third of them in one group, many ties and some NULL values, cut into many slices."""
    rows = spark.range(240_000).select(
        "id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.pmod(F.xxhash64("id"), F.lit(50))).cast("int").alias("k"),
        F.when(F.col("id") % 97 > 0, F.pmod(F.xxhash64("id", F.lit(1)), F.lit(30_000))).cast("decimal(19,2)").alias("v"),
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        plain = F.rank().over(Window.partitionBy("k").orderBy(F.col("v").desc_nulls_last()))
        expected = rows.select("id", plain.alias("r"), F.count("*").over(Window.partitionBy("k")).alias("n"))
        got = sliced_rank(rows, ["k"], "v", "r", count_col="n", rows_per_slice=1_000).select("id", F.col("r").cast("int"), "n")
        assert got.count() == 240_000
        assert got.exceptAll(expected).isEmpty()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
