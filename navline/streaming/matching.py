"""Matching of investor allocations with fund cashflows while both arrive.

Both tables are read as one stream, so they share a checkpoint and every micro-batch is either stored for both or for
neither.  A micro-batch adds its rows to a log.  A partner may come months later, and a correction later still, so
nothing may expire as it would in a join of streams with watermarks: matches are found in the log, by one join on the cashflow.

A row is identified by its own id and load time, so a micro-batch that is stored twice, or a stream that is read
again from the start, changes nothing.  The checkpoint belongs to one log; a new log starts a new one.

After each run, rows that still have no partner ``deadline_days`` after their day are stored as the overdue report.  A
partner that comes later takes its row off the next report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navline.functions.dates import date_from_key_sql
from navline.functions.money import money_times_share_sql
from navline.operators.current import distinct_by_key, latest_version
from navline.sources.schemas import CASHFLOWS, INVESTOR_CASHFLOWS
from navline.sources.store import TableStore

NAMESPACE = "matching"
ARRIVALS = "arrivals"
OVERDUE = "overdue"
ARRIVAL_SCHEMA = (
    "cashflow_id BIGINT, investor_cashflow_id BIGINT, investor_id BIGINT, amount DECIMAL(19,2), share DECIMAL(18,10), "
    "loaded_at TIMESTAMP_NTZ, day DATE"
)


def arrivals(cashflows: DataFrame, allocations: DataFrame) -> DataFrame:
    """Rows of both tables in one shape; only allocations have an ``investor_cashflow_id``."""
    day = f"{date_from_key_sql('DateKey')} AS day"
    flows = cashflows.selectExpr(
        "CashflowID AS cashflow_id", "CAST(NULL AS BIGINT) AS investor_cashflow_id", "CAST(NULL AS BIGINT) AS investor_id",
        "Amount AS amount", "CAST(NULL AS DECIMAL(18,10)) AS share", "LoadedAt AS loaded_at", day,
    )
    return flows.unionByName(allocations.selectExpr(
        "CashflowID AS cashflow_id", "InvestorCashflowID AS investor_cashflow_id", "InvestorID AS investor_id",
        "Amount AS amount", "CommitmentSharePct AS share", "CAST(NULL AS TIMESTAMP_NTZ) AS loaded_at", day,
    ))


def matches(arrived: DataFrame) -> DataFrame:
    """Every allocation with what its cashflow's current amount would give, and every cashflow without allocations."""
    flows = latest_version(arrived.where("investor_cashflow_id IS NULL"), "cashflow_id", "loaded_at").selectExpr(
        "cashflow_id AS flow_id", "amount AS flow_amount", "day AS flow_day"
    )
    allocations = distinct_by_key(arrived.where("investor_cashflow_id IS NOT NULL"), "investor_cashflow_id")
    both = allocations.join(flows, F.col("cashflow_id") == F.col("flow_id"), "full")
    return both.selectExpr(
        "coalesce(cashflow_id, flow_id) AS cashflow_id", "investor_cashflow_id", "investor_id",
        "CASE WHEN flow_id IS NULL THEN 'no cashflow' WHEN investor_cashflow_id IS NULL THEN 'not allocated' ELSE 'matched' END AS status",
        "amount AS allocated_amount", f"{money_times_share_sql('flow_amount', 'share')} AS expected_amount",
        "coalesce(day, flow_day) AS day",
    ).withColumn("difference", F.expr("CAST(allocated_amount - expected_amount AS DECIMAL(38,2))"))


def overdue(matched: DataFrame, newest_day, deadline_days: int) -> DataFrame:
    """Rows without a partner that are dated ``deadline_days`` or more before ``newest_day``."""
    return matched.where("status != 'matched'").where(F.datediff(F.lit(newest_day).cast("date"), "day") >= deadline_days)


def run_allocation_matching(
    spark: SparkSession, cashflows: str, allocations: str, store: TableStore, checkpoint_base: str,
    deadline_days: int = 30, max_files_per_trigger: int = 100,
) -> DataFrame:
    """Read what is new under both sources (paths or globs), store the overdue report and return all matches."""
    if not store.versions(NAMESPACE, ARRIVALS):
        store.publish(NAMESPACE, ARRIVALS, spark.createDataFrame([], ARRIVAL_SCHEMA))
    log = store.versions(NAMESPACE, ARRIVALS)[0].rsplit("/", 1)[-1]

    def source(path: str, schema) -> DataFrame:
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)

    stream = arrivals(source(cashflows, CASHFLOWS.schema), source(allocations, INVESTOR_CASHFLOWS.schema))
    query = (
        stream.writeStream.foreachBatch(lambda rows, epoch: store.publish(NAMESPACE, ARRIVALS, rows) and None)
        .option("checkpointLocation", f"{checkpoint_base}/{log}").trigger(availableNow=True).start()
    )
    query.awaitTermination()

    stored = [f"{v}/data" for v in store.versions(NAMESPACE, ARRIVALS)]
    arrived = spark.read.schema(ARRIVAL_SCHEMA).parquet(*stored)
    matched = matches(arrived)
    newest = arrived.agg(F.max("day")).first()[0]
    store.publish(NAMESPACE, OVERDUE, overdue(matched, newest, deadline_days))
    return matched.drop("day")
