"""Physical-plan properties: no Python in the hot path, pruned scans, no pair joins in the mart, group limits before shuffles."""

import support

from navline import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_plan_is_jvm_only_and_pairs_free(spark):
    plan = _plan(jobs.mart_fund_quarterly_performance(spark, support.data_dir("sf0.001")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # The snapshot x flow pairs are never formed: no join carries an inequality condition.
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and not any("<=" in line for line in joins)
    assert "Window" in plan


def test_scans_read_only_needed_columns(spark):
    df = jobs.latest_scorecard(spark, support.data_dir("sf0.001"))
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "cashflows" in line]
    assert scan and all("CashflowRef" not in line for line in scan)


def test_fund_filter_reaches_the_fund_scan(spark):
    """The fund filter is pushed into the funds scan; on the delivery logs it applies right
    after the current version is chosen, since a correction may move a row to another fund."""
    plan = _plan(jobs.irr_inputs_for_fund(spark, support.data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "funds.parquet" in line]
    assert scans and all("EqualTo(FundID,1)" in line for line in scans)


def test_xirr_runs_python_only_in_the_solver(spark):
    plan = _plan(jobs.xirr_by_snapshot(spark, support.data_dir("sf0.001")))
    assert plan.count("MapInPandas") == 1 and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_pair_joins_run_on_key_and_bucket(spark):
    plan = _plan(jobs.irr_inputs(spark, support.data_dir("sf0.001")))
    range_joins = [line for line in plan.splitlines() if "Join" in line and "<=" in line]
    assert range_joins and all("_pair_bucket" in line for line in range_joins)
    assert "BroadcastExchange" in plan


def test_top_investors_are_limited_before_the_shuffle(spark):
    """The top-three share ranks investors with a filtered row_number, which Spark cuts to three
    rows per fund in each map task, so a fund with many investors never lands whole in one task."""
    plan = _plan(jobs.fund_investor_concentration(spark, support.data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_key_checks_scan_each_child_once(spark):
    plan = _plan(jobs.key_integrity(spark, support.data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "investor_cashflows.parquet" in line]
    assert len(scans) == 1
