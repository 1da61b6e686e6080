"""Upsert of cashflow delivery batches into a current cashflow table.

Applying a batch appends its rows to a log; the current table is the log's newest
row per CashflowID, chosen when it is read.  So no run rewrites what is stored,
batches can arrive in any order, and a row that is appended twice changes nothing.

A delivered row is pending until the log holds it, so a batch may come in several
parts.  A small batch is written whole by one task, a large one by several, and
each file appears as soon as its task commits.  A run that is stopped leaves
what it has finished, and the next one goes on with the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navline.operators.current import current_cashflows
from navline.sources.schemas import CASHFLOWS
from navline.sources.store import TableStore

NAMESPACE = "current"
TABLE = "cashflow_deliveries"
ROWS_PER_TASK = 1_000_000


def delivery_log(store: TableStore, namespace: str = NAMESPACE, table: str = TABLE) -> DataFrame:
    """Every delivered row of the batches applied so far."""
    path = store.table_dir(namespace, table)
    if not store.exists(path):
        return store.spark.createDataFrame([], CASHFLOWS.schema).limit(0)  # Spark plans no join with what is surely empty
    return store.spark.read.schema(CASHFLOWS.schema).parquet(path)


def pending_rows(deliveries: DataFrame, log: DataFrame) -> DataFrame:
    """Rows of ``deliveries`` that are not in ``log``, known by CashflowID, LoadedAt and BatchID, any of which may be NULL."""
    names = ["CashflowID", "LoadedAt", "BatchID"]
    applied = log.select(*[F.col(c).alias(f"_{c}") for c in names])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in names]
    return deliveries.select(*CASHFLOWS.column_names).join(applied, same, "left_anti")


def pending_batches(deliveries: DataFrame, log: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The pending rows, each batch whole in one partition up to ``rows_per_task`` rows."""
    pending = pending_rows(deliveries, log)
    large = pending.groupBy(F.col("BatchID").alias("_of")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows_per_task)
    parts = F.coalesce(F.ceil(F.col("_n") / rows_per_task), F.lit(1))
    split = pending.join(F.broadcast(large), F.col("BatchID").eqNullSafe(F.col("_of")), "left")  # at most one in rows_per_task rows
    return split.repartition("BatchID", F.pmod(F.xxhash64("CashflowID"), parts)).select(*CASHFLOWS.column_names)


def append_batches(pending: DataFrame, store: TableStore, namespace: str = NAMESPACE, table: str = TABLE) -> None:
    """Add ``pending`` to the log; each task's file stays even if the job is stopped later.

    The log is kept for good, so it is packed with zstd.
    """
    pending.write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2").option(
        "maxRecordsPerFile", 0
    ).parquet(store.table_dir(namespace, table), compression="zstd")


def merge_cashflow_deliveries(
    store: TableStore, deliveries: DataFrame, namespace: str = NAMESPACE, table: str = TABLE
) -> DataFrame:
    """Apply every pending delivery batch and return the current cashflow table."""
    log = delivery_log(store, namespace, table)
    if not pending_rows(deliveries, log).isEmpty():
        append_batches(pending_batches(deliveries, log), store, namespace, table)
    return current_cashflows(delivery_log(store, namespace, table))
