"""Join operators, ranks, landings and the investor register against plain Python on small made-up rows."""

import datetime as dt
import os
import random

import pytest
import support
from pyspark.sql import functions as F

from navline import jobs
from navline.operators.nearest import nearest_earlier
from navline.operators.overlap import overlapping
from navline.operators.rank import SLICES, in_slices
from navline.plans.register import investor_name_matches
from navline.plans.versions import changed_rows, differing_buckets, store_landing
from navline.sources.store import TableStore
from navline.streaming import matching


def day(n):
    return None if n is None else dt.date(2020, 1, 1) + dt.timedelta(n)


def test_nearest_earlier_row(spark):
    rng = random.Random(5)
    asks = [(i, rng.choice("ab") if i % 9 else None, rng.choice([None, *range(40)])) for i in range(200)]
    marks = [(i, rng.choice("abc") if i % 7 else None, rng.choice([None, *range(0, 40, 3)])) for i in range(60)]
    left = spark.createDataFrame([(i, k, day(d)) for i, k, d in asks], "id int, k string, at date")
    right = spark.createDataFrame([(i, k, day(d)) for i, k, d in marks], "mark int, k string, day date")
    found = nearest_earlier(left, right, ["k"], "at", "day", F.col("mark"), F.col("mark"), "near").collect()
    expected = {}
    for i, k, d in asks:
        earlier = [(e, m) for m, key, e in marks if key == k and k is not None and None not in (e, d) and e <= d]
        expected[i] = max(earlier)[1] if earlier else None
    assert {r["id"]: r["near"] for r in found} == expected and len(found) == len(asks)


@pytest.mark.parametrize("bucket_days", [1, 10, 1000])
def test_overlapping_intervals_are_found_once(spark, bucket_days):
    rng = random.Random(6)
    spans = lambda n: [(i, rng.choice(["a", "b", None]), a := rng.choice([None, *range(60)]), None if a is None else a + rng.randint(-2, 30)) for i in range(n)]
    one, two = spans(80), spans(80)
    table = lambda rows, names: spark.createDataFrame([(i, k, day(a), day(b)) for i, k, a, b in rows], names)
    left, right = table(one, "l int, k string, l1 date, l2 date"), table(two, "r int, k string, r1 date, r2 date")
    found = sorted((r.l, r.r, r.from_date, r.to_date) for r in overlapping(left, right, ["k"], ("l1", "l2"), ("r1", "r2"), bucket_days).collect())
    expected = sorted(
        (i, j, day(max(a, c)), day(min(b, d)))
        for i, k, a, b in one for j, m, c, d in two
        if k is not None and k == m and None not in (a, c) and a <= b and c <= d and max(a, c) <= min(b, d)
    )
    assert found == expected


def test_one_huge_value_does_not_fill_a_slice(spark):
    rows = spark.range(100_000).select(F.lit("g").alias("k"), F.when(F.col("id") == 5, 10**15).otherwise(F.col("id")).cast("decimal(19,2)").alias("v"))
    sizes = [r["count"] for r in in_slices(rows, ["k"], "v", rows_per_slice=1_000).groupBy("_rank_slice").count().collect()]
    assert len(sizes) > SLICES // 2 and max(sizes) < 5 * 100_000 / SLICES


def test_names_one_error_apart(spark):
    names = ["Alpha Fonds AG", "alpha-fonds a.g.", "Álpha Fönds AG", "Alpha Fond AG", "Alhpa Fonds AG", "Alpha Fonds A", "X", "Y", None, "--", "日本", "日本生"]
    table = spark.createDataFrame(list(enumerate(names)), "InvestorID long, InvestorName string")
    found = {r.investor_id: (r.same_name_count, r.similar_name_count, r.match_id) for r in investor_name_matches(table).collect()}
    assert found == {
        0: (2, 2, 1), 1: (2, 2, 0), 2: (2, 2, 0), 3: (0, 3, 0), 5: (0, 3, 0), 6: (0, 1, 7), 7: (0, 1, 6), 10: (0, 1, 11), 11: (0, 1, 10),
    }


def test_landings_that_differ(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    schema = "id long, a string, b int"
    old = [(i, f"a{i}", i) for i in range(1000)]
    new = [r for r in old if r[0] != 7] + [(1000, None, None)]
    new[10] = (new[10][0], None, new[10][2])
    versions = [store_landing(store, "t", spark.createDataFrame(rows, schema), "id", ["a", "b"], 64) for rows in (old, new, new)]
    assert len(differing_buckets(store, *versions[:2])) <= 3 and differing_buckets(store, *versions[1:]) == []
    found = changed_rows(store, *versions[:2], "id", ["a", "b"]).collect()
    assert sorted((r.change, r.changed_columns, (r.after or r.before).id) for r in found if r.change != "changed") == [("added", None, 1000), ("removed", None, 7)]
    assert [(r.changed_columns, r.after.id) for r in found if r.change == "changed"] == [("a", new[10][0])]
    assert changed_rows(store, *versions[1:], "id", ["a", "b"]).count() == 0


def test_reach_is_within_five_percent(spark):
    folder = support.data_dir("sf0.1")
    found = {r.level: r for r in jobs.investor_reach(spark, folder).where("level = 'total'").collect()}
    exact = support.scalar(support.duck(folder), "SELECT count(DISTINCT InvestorID) FROM commitments")
    assert abs(found["total"].investor_count - exact) <= 0.05 * exact


def test_partners_that_arrive_in_any_order(spark, scratch):
    """Cashflow 1 comes with its allocation, 2 has none, and 3's cashflow comes after its allocation was reported overdue."""
    store, landing = TableStore(spark, os.path.join(scratch, "store")), os.path.join(scratch, "landing")
    flow = lambda i, amount, loaded: f"SELECT {i}L AS CashflowID, CAST({amount} AS DECIMAL(19,2)) AS Amount, TIMESTAMP_NTZ '{loaded}' AS LoadedAt, 20200{i}01 AS DateKey"
    share = lambda i, of, amount: f"SELECT {i}L AS InvestorCashflowID, {of}L AS CashflowID, 9L AS InvestorID, CAST({amount} AS DECIMAL(19,2)) AS Amount, CAST(0.5 AS DECIMAL(18,10)) AS CommitmentSharePct, 20200{of}01 AS DateKey"

    def deliver(name, *rows):
        spark.sql(" UNION ALL ".join(rows)).write.mode("append").parquet(os.path.join(landing, f"{name}.parquet"))

    def run():
        sources = [os.path.join(landing, f"{n}*.parquet") for n in ("cashflows", "investor_cashflows")]
        found = matching.run_allocation_matching(spark, *sources, store, os.path.join(scratch, "checkpoints"))
        late = store.read(matching.NAMESPACE, matching.OVERDUE)
        return {(r.cashflow_id, r.investor_cashflow_id): (r.status, r.difference) for r in found.collect()}, {r.cashflow_id for r in late.collect()}

    deliver("cashflows", flow(1, -100, "2020-01-02"), flow(2, -100, "2020-02-02"), flow(2, -100, "2020-02-02"), flow(9, 1, "2020-09-02"))
    deliver("investor_cashflows", share(11, 1, -50), share(11, 1, -50), share(13, 3, -50))
    first, late = run()
    assert first == {(1, 11): ("matched", 0), (2, None): ("not allocated", None), (3, 13): ("no cashflow", None), (9, None): ("not allocated", None)}
    assert late == {2, 3}
    deliver("cashflows", flow(3, -120, "2020-10-02"), flow(1, -90, "2020-10-02"))
    second, late = run()
    assert second == first | {(1, 11): ("matched", -5), (3, 13): ("matched", 10)} and late == {2}
    assert run() == (second, {2})
