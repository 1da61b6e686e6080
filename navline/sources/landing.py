"""Landing: typed read, contract checks with quarantine, full atomic reload.

One pass over the extract tags every row with the list of landing checks it
fails (NOT NULL and maximum text length, from the declared contract).  The rows
are written once, partitioned by ``landing_status``: ``accepted`` rows form the
raw table, ``quarantined`` rows keep every input column plus their failed
checks.  Both land in one new version of the table that becomes current only
when the write has committed, so a failed run leaves the previous table, and a
rerun on the same input yields the same table.  Values pass through untouched:
no trimming, case change, parsing or de-duplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from navline.sources.extracts import extract_format, extract_path, read_extract
from navline.sources.schemas import CONTRACTS, RAW_TABLES, TableContract
from navline.sources.store import TableStore

RAW_NAMESPACE = "raw"
STATUS = "landing_status"
ACCEPTED = "accepted"
QUARANTINED = "quarantined"
FAILED_CHECKS = "failed_checks"


def violation_checks(contract: TableContract) -> list[tuple[str, str, int | None, str]]:
    """(column, check, max_length, violating-row SQL condition) for every landing check of a table."""
    checks = []
    for c in contract.columns:
        if c.required:
            checks.append((c.name, "not_null", None, f"`{c.name}` IS NULL"))
    for c in contract.columns:
        if c.max_length is not None:
            checks.append((c.name, "max_length", c.max_length, f"length(`{c.name}`) > {c.max_length}"))
    return checks


def failed_checks(contract: TableContract) -> Column:
    """Array of ``column:check`` labels that a row fails; empty when the row meets the contract.

    Joined from one array per check: Spark compiles that, while it interprets a ``filter`` with a lambda for every row.
    """
    labels = ", ".join(f"IF({bad}, array('{name}:{check}'), array())" for name, check, _, bad in violation_checks(contract))
    return F.expr(f"concat({labels})")


def tag_rows(df: DataFrame, contract: TableContract) -> DataFrame:
    tagged = df.withColumn(FAILED_CHECKS, failed_checks(contract))
    return tagged.withColumn(
        STATUS, F.when(F.size(F.col(FAILED_CHECKS)) == 0, F.lit(ACCEPTED)).otherwise(F.lit(QUARANTINED))
    )


def _read_status(store: TableStore, version: str, contract: TableContract, status: str, with_checks: bool) -> DataFrame:
    path = f"{version}/data/{STATUS}={status}"
    schema = contract.schema
    if with_checks:
        schema = schema.add(FAILED_CHECKS, T.ArrayType(T.StringType()))
    if store.exists(path):
        return store.spark.read.schema(schema).parquet(path)
    return store.spark.createDataFrame([], schema)


def land(store: TableStore, spark: SparkSession, source: str, contract: TableContract, fmt: str = "parquet",
         namespace: str = RAW_NAMESPACE) -> str:
    """Land one extract into ``namespace.<table>``; returns the committed version folder."""
    tagged = tag_rows(read_extract(spark, source, contract, fmt), contract)
    version = store.new_version(namespace, contract.name)
    store.write_part(version, "data", tagged, partition_by=[STATUS])
    store.commit(version)
    return version


def landed(store: TableStore, version: str, contract: TableContract) -> DataFrame:
    """The accepted rows of a landed version, with the declared schema."""
    return _read_status(store, version, contract, ACCEPTED, with_checks=False)


def quarantine(store: TableStore, version: str, contract: TableContract) -> DataFrame:
    """The rejected rows of a landed version, with their failed checks."""
    return _read_status(store, version, contract, QUARANTINED, with_checks=True)


def land_from_folder(spark: SparkSession, store: TableStore, folder: str, table: str, fmt: str = "auto") -> DataFrame:
    """Land ``<table>.parquet`` (or ``<table>.csv``) from ``folder`` and return the accepted rows."""
    contract = CONTRACTS[table]
    if fmt == "auto":
        fmt = extract_format(spark, folder, table)
    version = land(store, spark, extract_path(folder, table, fmt), contract, fmt)
    return landed(store, version, contract)


class LandedTables:
    """The current landed raw tables of a store, read by name like ``RawTables``."""

    def __init__(self, store: TableStore, namespace: str = RAW_NAMESPACE):
        self.store = store
        self.namespace = namespace

    def __getitem__(self, name: str) -> DataFrame:
        contract = CONTRACTS[name]
        version = self.store.current(self.namespace, name)
        if version is None:
            raise LookupError(f"table {self.namespace}.{name} has not been landed")
        return landed(self.store, version, contract)

    def __getattr__(self, name: str) -> DataFrame:
        if name in CONTRACTS:
            return self[name]
        raise AttributeError(name)

    def all(self) -> dict[str, DataFrame]:
        return {t.name: self[t.name] for t in RAW_TABLES}
