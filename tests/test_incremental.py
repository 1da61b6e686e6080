"""Stored tables, delivery upserts, streaming totals and incremental mart refresh."""

import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
import support
from pyspark.sql import functions as F

from navline.plans import oracle_sql
from navline.plans.warehouse import build_warehouse, publish_star
from navline.sources.extracts import RawTables
from navline.sources.schemas import CASHFLOWS
from navline.sources.store import TableStore
from navline.streaming.deliveries import append_batches, delivery_log, merge_cashflow_deliveries, pending_batches
from navline.streaming.incremental import refresh_mart


def _store(spark, scratch):
    return TableStore(spark, os.path.join(scratch, "store"))


def test_merge_in_any_order_and_rerun(spark, scratch):
    path = support.data_dir("odd")
    cashflows = RawTables(spark, path).cashflows
    store = _store(spark, scratch)
    late_half = cashflows.where(F.col("LoadedAt") >= F.lit("2020-01-01").cast("timestamp_ntz"))
    merge_cashflow_deliveries(store, late_half)
    merge_cashflow_deliveries(store, cashflows)
    result = merge_cashflow_deliveries(store, cashflows)
    support.assert_same(result, support.duck(path), oracle_sql("merge_cashflow_deliveries"))
    files = sorted(delivery_log(store).inputFiles())
    merge_cashflow_deliveries(store, late_half)
    assert sorted(delivery_log(store).inputFiles()) == files


def test_merge_goes_on_after_a_stop(spark, scratch):
    path = support.data_dir("odd")
    cashflows = RawTables(spark, path).cashflows
    store = _store(spark, scratch)
    pending = pending_batches(cashflows, delivery_log(store)).repartition(4, "BatchID")

    def stop_late(batches):
        import time

        from pyspark import TaskContext

        if TaskContext.get().partitionId() == 3:
            time.sleep(5)
            raise RuntimeError("stopped by the test")
        yield from batches

    with pytest.raises(Exception, match="stopped by the test"):
        append_batches(pending.mapInPandas(stop_late, pending.schema), store)
    kept = delivery_log(store)
    files = set(kept.inputFiles())
    done = {r[0]: r[1] for r in kept.groupBy("BatchID").count().collect()}
    sizes = {r[0]: r[1] for r in cashflows.groupBy("BatchID").count().collect()}
    assert 0 < len(done) < len(sizes)
    assert all(sizes[b] == n for b, n in done.items())
    result = merge_cashflow_deliveries(store, cashflows)
    support.assert_same(result, support.duck(path), oracle_sql("merge_cashflow_deliveries"))
    assert files < set(delivery_log(store).inputFiles())
    assert delivery_log(store).count() == cashflows.count()


def test_merge_takes_a_batch_in_parts_and_rows_without_a_batch(spark, scratch):
    cashflows = RawTables(spark, support.data_dir("odd")).cashflows
    one = cashflows.withColumn("BatchID", F.lit("B"))
    none = cashflows.withColumn("BatchID", F.lit(None).cast("string"))
    for name, rows in (("one", one), ("none", none)):
        store = _store(spark, os.path.join(scratch, name))
        merge_cashflow_deliveries(store, rows.where("CashflowID % 2 = 0"))
        merge_cashflow_deliveries(store, rows)
        result = merge_cashflow_deliveries(store, rows)
        assert delivery_log(store).count() == rows.count()
        assert result.count() == rows.select("CashflowID").distinct().count()


def test_first_deliveries_are_not_shuffled_to_an_empty_log(spark, scratch):
    cashflows = RawTables(spark, support.data_dir("odd")).cashflows
    pending = pending_batches(cashflows, delivery_log(_store(spark, scratch)))
    plan = pending._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" not in plan and "SortMergeJoin" not in plan


def test_large_batch_is_written_by_several_tasks(spark, scratch):
    cashflows = RawTables(spark, support.data_dir("odd")).cashflows.withColumn("BatchID", F.lit("B"))
    pending = pending_batches(cashflows, delivery_log(_store(spark, scratch)), rows_per_task=500)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        held = pending.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(r["count"] for r in held) == cashflows.count()
    assert len(held) > 1 and max(r["count"] for r in held) < 0.7 * cashflows.count()


def test_incremental_refresh_matches_full_build(spark, scratch):
    import datetime as dt

    path = support.data_dir("odd")
    raw = RawTables(spark, path)
    store = _store(spark, scratch)
    first = refresh_mart(spark, store, raw, up_to=dt.datetime(2019, 1, 1))
    before = {r["nav_id"]: r for r in first.collect()}
    second = refresh_mart(spark, store, raw, up_to=dt.datetime(2023, 1, 1))
    touched = {
        r["FundID"] for r in raw.cashflows.select("FundID", "LoadedAt")
        .where((F.col("LoadedAt") > F.lit(dt.datetime(2019, 1, 1))) & (F.col("LoadedAt") <= F.lit(dt.datetime(2023, 1, 1))))
        .collect()
    } | {
        r["FundID"] for r in raw.nav.where((F.col("LoadedAt") > F.lit(dt.datetime(2019, 1, 1)))
                                           & (F.col("LoadedAt") <= F.lit(dt.datetime(2023, 1, 1)))).collect()
    }
    for r in second.collect():
        if r["fund_id"] not in touched and r["nav_id"] in before:
            assert r == before[r["nav_id"]]
    final = refresh_mart(spark, store, raw)
    support.assert_same(final, support.duck(path), oracle_sql("incremental_mart_refresh"))


def test_publish_star_and_build_warehouse(spark, scratch):
    path = support.data_dir("sf0.001")
    store = _store(spark, scratch)
    counts = {r["table_name"]: r["row_count"] for r in publish_star(spark, store, RawTables(spark, path)).collect()}
    con = support.duck(path)
    for name in counts:
        assert counts[name] == support.scalar(con, f"SELECT COUNT(*) FROM ({oracle_sql(name)})")
    assert spark.table("mart.fact_nav").count() == counts["fact_nav"]

    built = {r["object_name"]: (r["layer"], r["row_count"]) for r in build_warehouse(spark, store, path).collect()}
    assert len(built) == 24
    assert built["mart_fund_quarterly_performance"][0] == "mart"
    rebuilt = {r["object_name"]: (r["layer"], r["row_count"]) for r in build_warehouse(spark, store, path).collect()}
    assert rebuilt == built
    assert built["land_cashflows"][1] <= support.scalar(con, "SELECT COUNT(*) FROM cashflows")


def test_landed_schema_is_declared(spark):
    assert [f.name for f in CASHFLOWS.schema] == CASHFLOWS.column_names


def test_incremental_refresh_follows_a_flow_moved_between_funds(spark, scratch):
    import datetime as dt

    import fixtures as fx

    folder = fx.write_folder(spark, os.path.join(scratch, "moved"), {
        "funds": [fx.fund(1), fx.fund(2)],
        "cashflows": [
            fx.cashflow(1, 20200115, "-100", "-100", cashflow_id=5, loaded=dt.datetime(2020, 2, 1)),
            # Made-up correction for the test: the same cashflow re-delivered under another fund.
            fx.cashflow(2, 20200115, "-100", "-100", cashflow_id=5, loaded=dt.datetime(2020, 6, 1)),
        ],
        "nav": [
            fx.valuation(1, 1, 20200331, "50", "50", loaded=dt.datetime(2020, 4, 1)),
            fx.valuation(2, 2, 20200331, "50", "50", loaded=dt.datetime(2020, 4, 1)),
        ],
        "date_dim": fx.calendar_rows(dt.date(2020, 1, 1), dt.date(2020, 12, 31)),
    })
    raw = RawTables(spark, folder)
    store = _store(spark, scratch)
    first = {r["nav_id"]: r["cumulative_paid_in"] for r in refresh_mart(spark, store, raw, up_to=dt.datetime(2020, 5, 1)).collect()}
    assert first == {1: Decimal("100.00"), 2: Decimal("0.00")}
    final = {r["nav_id"]: r["cumulative_paid_in"] for r in refresh_mart(spark, store, raw).collect()}
    assert final == {1: Decimal("0.00"), 2: Decimal("100.00")}


def _refreshes_like_a_full_build(spark, scratch, cashflows, valuations, later_cashflows=(), later_valuations=()):
    """Refresh, deliver the later rows, refresh again; the stored mart must equal one built from everything."""
    import datetime as dt

    import fixtures as fx

    store = _store(spark, scratch)
    tables = {"funds": [fx.fund(1), fx.fund(2)], "date_dim": fx.calendar_rows(dt.date(2020, 1, 1), dt.date(2020, 12, 31))}
    for name, flows, values in (("a", cashflows, valuations), ("b", [*cashflows, *later_cashflows], [*valuations, *later_valuations])):
        folder = fx.write_folder(spark, os.path.join(scratch, name), {**tables, "cashflows": flows, "nav": values})
        raw = RawTables(spark, folder)
        got = refresh_mart(spark, store, raw)
        full = refresh_mart(spark, TableStore(spark, os.path.join(scratch, f"full-{name}")), raw)
        assert support.rows_of_spark(got) == support.rows_of_spark(full)
    return {r["nav_id"]: r["cumulative_paid_in"] for r in got.collect()}


def test_refresh_drops_a_flow_whose_correction_has_no_fund(spark, scratch):
    import datetime as dt

    import fixtures as fx

    flow = fx.cashflow(1, 20200115, "-100", "-100", cashflow_id=5, loaded=dt.datetime(2020, 2, 1))
    # Made-up correction for the test: the fund is missing.
    lost = fx.cashflow(None, 20200115, "-100", "-100", cashflow_id=5, loaded=dt.datetime(2020, 6, 1))
    value = fx.valuation(1, 1, 20200331, "50", "50", loaded=dt.datetime(2020, 4, 1))
    assert _refreshes_like_a_full_build(spark, scratch, [flow, lost], [value]) == {1: Decimal("0.00")}


def test_refresh_forgets_flows_that_moved_away_earlier(spark, scratch):
    import datetime as dt

    import fixtures as fx

    moved = [fx.cashflow(f, 20200115, "-100", "-100", cashflow_id=5, loaded=dt.datetime(2020, m, 1)) for f, m in ((1, 2), (2, 3))]
    values = [fx.valuation(f, f, 20200331, "50", "50", loaded=dt.datetime(2020, 4, 1)) for f in (1, 2)]
    new = fx.cashflow(1, 20200120, "-7", "-7", cashflow_id=6, loaded=dt.datetime(2020, 8, 1))
    assert _refreshes_like_a_full_build(spark, scratch, moved, values, [new]) == {1: Decimal("7.00"), 2: Decimal("100.00")}


def test_refresh_sees_deliveries_with_an_old_load_time(spark, scratch):
    import datetime as dt

    import fixtures as fx

    flow = fx.cashflow(1, 20200115, "-100", "-100", cashflow_id=5, loaded=dt.datetime(2020, 9, 1))
    values = [fx.valuation(1, 1, 20200331, "50", "50", loaded=dt.datetime(2020, 4, 1)),
              fx.valuation(2, 1, 20200630, "60", "60", loaded=dt.datetime(2020, 7, 1))]
    assert len(_refreshes_like_a_full_build(spark, scratch, [flow], values[:1], later_valuations=values[1:])) == 2


def test_every_way_to_store_a_fact_gives_the_same_rows(spark, scratch):
    import datetime as dt

    import fixtures as fx

    from navline import jobs
    from navline.plans.warehouse import store_star_table

    folder = fx.write_folder(spark, os.path.join(scratch, "in"), {
        "funds": [fx.fund(1)],
        "cashflows": [
            fx.cashflow(1, 20200115, "-100", "-100", cashflow_id=5, loaded=dt.datetime(2020, 2, 1)),
            # Made-up correction for the test: a required field is missing, which landing quarantines.
            fx.cashflow(1, 20200115, None, None, cashflow_id=5, loaded=dt.datetime(2020, 6, 1)),
        ],
        "nav": [fx.valuation(1, 1, 20200331, "50", "50", loaded=dt.datetime(2020, 4, 1))],
        "date_dim": fx.calendar_rows(dt.date(2020, 1, 1), dt.date(2020, 12, 31)),
        **{t: [] for t in ("investors", "commitments", "investor_cashflows", "assets", "asset_snapshots", "fx_rates")},
    })
    store = _store(spark, scratch)
    alone = support.rows_of_spark(store_star_table(store, RawTables(spark, folder), "fact_cashflows"))
    publish_star(spark, store, RawTables(spark, folder))
    assert support.rows_of_spark(store.read("mart", "fact_cashflows")) == alone
    build_warehouse(spark, store, folder)
    assert support.rows_of_spark(store.read("mart", "fact_cashflows")) == alone
    assert support.rows_of_spark(jobs.fact_cashflows(spark, folder)) == alone
