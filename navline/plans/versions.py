"""What changed between two landings of a table.

A landing is stored as one version: its rows in buckets by a hash of their id, and beside them a small table with each
bucket's number of rows and a checksum.  Two landings are compared by those first; only buckets that differ are read
and joined, so the work grows with what changed, not with the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navline.operators.current import current_cashflows
from navline.sources.store import TableStore

ROWS_PER_BUCKET = 1_000_000


def _in_buckets(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    return rows.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))


def store_landing(store: TableStore, name: str, rows: DataFrame, key: str, compared: Sequence[str], buckets: int) -> str:
    """Store ``rows``, one per ``key``, as a new version of the table ``name``; returns the version.

    Only versions with the same number of ``buckets`` can be compared.
    """
    version = store.new_version("landings", name)
    store.write_part(version, "data", _in_buckets(rows, key, buckets).repartition("_bucket"), ["_bucket"])
    mark = F.xxhash64(*[F.struct(F.col(c).isNull(), F.col(c)) for c in (key, *compared)])
    kept = _in_buckets(store.read_part(version, schema=rows.schema), key, buckets)
    sums = kept.groupBy("_bucket").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.shiftright(mark, 32)).alias("high"),
        F.sum(mark.bitwiseAND(F.lit((1 << 32) - 1))).alias("low"),
    )
    store.write_part(version, "buckets", sums)
    store.commit(version)
    return version


def differing_buckets(store: TableStore, before: str, after: str) -> list[int]:
    """Buckets whose rows are not the same in both versions; at most as many as there are buckets."""
    old, new = (store.read_part(v, "buckets") for v in (before, after))
    either = old.exceptAll(new).union(new.exceptAll(old))
    return sorted(r[0] for r in either.select("_bucket").distinct().collect())


def changed_rows(store: TableStore, before: str, after: str, key: str, compared: Sequence[str]) -> DataFrame:
    """(before, after, change, changed_columns) for every id added, removed or changed; each side is a struct or NULL."""
    apart = differing_buckets(store, before, after)

    def side(version: str, name: str) -> DataFrame:
        rows = store.read_part(version).where(F.col("_bucket").isin(apart))
        return rows.select(F.col(key).alias(f"_{name}"), F.struct(*[c for c in rows.columns if c != "_bucket"]).alias(name))

    both = side(before, "before").join(side(after, "after"), F.col("_before") == F.col("_after"), "full")
    columns = ", ".join(f"CASE WHEN NOT (before.`{c}` <=> after.`{c}`) THEN '{c}' END" for c in compared)
    return both.selectExpr(
        "before", "after", "CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' ELSE 'changed' END AS change",
        f"CASE WHEN before IS NOT NULL AND after IS NOT NULL THEN concat_ws(',', {columns}) END AS changed_columns",
    ).where("change != 'changed' OR changed_columns != ''")


def version_changes(store: TableStore, cashflows: DataFrame, since: str = "2025-01-01 00:00:00") -> DataFrame:
    """Cashflows added or corrected by deliveries from ``since`` on, which columns changed, and the CHF amounts."""
    compared = [c for c in cashflows.columns if c not in ("CashflowID", "BatchID", "LoadedAt")]
    earlier = cashflows.where(F.col("LoadedAt") < F.lit(since).cast("timestamp_ntz"))
    buckets = 16 + cashflows.count() // ROWS_PER_BUCKET
    before, after = (
        store_landing(store, "cashflows", current_cashflows(rows), "CashflowID", compared, buckets) for rows in (earlier, cashflows)
    )
    return changed_rows(store, before, after, "CashflowID", compared).selectExpr(
        "coalesce(after.CashflowID, before.CashflowID) AS cashflow_id", "change", "changed_columns", "after.FundID AS fund_id",
        "before.AmountCHF AS amount_chf_before", "after.AmountCHF AS amount_chf_after",
    )
