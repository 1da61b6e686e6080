"""Data-quality audits of the raw tables.

Each audit is a summary (rows checked, violations) rather than a list of bad
rows, so a clean result is still visible.  Every check is one aggregation pass
over its table; orphan checks are outer joins against the parent's distinct
keys, which Spark broadcasts or shuffles by their measured size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navline.sources.landing import violation_checks
from navline.sources.schemas import RAW_TABLES, TableContract


def contract_violations(df: DataFrame, contract: TableContract) -> DataFrame:
    """One row per landing check of ``contract`` with rows checked and violating rows, in one pass."""
    checks = violation_checks(contract)
    counts = df.selectExpr(
        "count(1) AS rows_checked", *[f"count_if({bad}) AS _v{i}" for i, (_, _, _, bad) in enumerate(checks)]
    )
    entries = ", ".join(
        f"'{name}', '{check}', CAST({'NULL' if limit is None else limit} AS INT), _v{i}"
        for i, (name, check, limit, _) in enumerate(checks)
    )
    return counts.selectExpr(
        f"'{contract.name}' AS table_name", "rows_checked",
        f"stack({len(checks)}, {entries}) AS (column_name, `check`, max_length, violations)",
    ).select("table_name", "column_name", "check", "max_length", "rows_checked", "violations")


def raw_contract_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [contract_violations(tables[t.name], t) for t in RAW_TABLES])


def _labelled(df: DataFrame, table: str, check: str, rows: str, violations: str) -> DataFrame:
    return df.selectExpr(
        f"'{table}' AS table_name", f"'{check}' AS `check`",
        f"CAST({rows} AS BIGINT) AS rows_checked", f"CAST({violations} AS BIGINT) AS violations",
    )


def _dup_grain(table: str, df: DataFrame, grain: list[str], key: str) -> DataFrame:
    per_grain = df.groupBy(*grain).agg(F.expr("count(1) AS _n"), F.expr(f"count(DISTINCT {key}) AS _ids"))
    return _labelled(
        per_grain, table, "dup_grain", "coalesce(sum(_n), 0)", "coalesce(sum(CASE WHEN _ids > 1 THEN _n END), 0)"
    )


#: (check, column, parent table): the references of each raw table; a parent's key has the same name.
REFERENCES = {
    "commitments": [("orphan_fund", "FundID", "funds"), ("orphan_investor", "InvestorID", "investors")],
    "cashflows": [("orphan_fund", "FundID", "funds"), ("orphan_asset", "AssetID", "assets")],
    "investor_cashflows": [
        ("orphan_fund", "FundID", "funds"), ("orphan_investor", "InvestorID", "investors"), ("orphan_cashflow", "CashflowID", "cashflows"),
    ],
    "nav": [("orphan_fund", "FundID", "funds")],
    "assets": [("orphan_fund", "FundID", "funds")],
    "asset_snapshots": [("orphan_fund", "FundID", "funds"), ("orphan_asset", "AssetID", "assets")],
}


def _keys(tables: dict[str, DataFrame], table: str, key: str) -> DataFrame:
    """Repeated ids and non-null references without a parent, from one scan of ``table``.

    Rows are first counted per check and key (a partial aggregate), so the join sees one row per key and a hot
    key cannot skew it.
    """
    references = REFERENCES.get(table, [])
    checks = [("dup_id", key), *[(check, column) for check, column, _ in references]]
    stacked = ", ".join(f"struct('{check}' AS check, CAST({column} AS BIGINT) AS key)" for check, column in checks)
    counted = tables[table].selectExpr(f"inline(array({stacked}))").groupBy("check", "key").agg(F.expr("count(1) AS n"))
    bad = "check = 'dup_id' AND n > 1"
    if references:
        parents = reduce(DataFrame.unionByName, [
            tables[parent].selectExpr(f"'{check}' AS check", f"CAST({column} AS BIGINT) AS key").where("key IS NOT NULL")
            for check, column, parent in references
        ])
        counted = counted.join(parents.distinct().withColumn("hit", F.lit(True)), ["check", "key"], "left")
        bad = f"{bad} OR check <> 'dup_id' AND key IS NOT NULL AND hit IS NULL"
    none = ", ".join(f"struct('{check}' AS check, 0L AS n, false AS bad)" for check, _ in checks)
    every = counted.selectExpr("check", "n", f"{bad} AS bad").union(
        tables[table].sparkSession.range(1).selectExpr(f"inline(array({none}))")
    )
    return every.groupBy("check").agg(F.sum("n").alias("rows_checked"), F.expr("coalesce(sum(CASE WHEN bad THEN n END), 0L) AS violations")).select(
        F.lit(table).alias("table_name"), "check", "rows_checked", "violations"
    )


def key_integrity(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated ids, repeated grains and orphan references per raw table and check."""
    parts = [_keys(tables, c.name, c.key) for c in RAW_TABLES]
    parts += [
        _dup_grain("nav", tables["nav"], ["FundID", "ValuationDateKey"], "NAVID"),
        _dup_grain("asset_snapshots", tables["asset_snapshots"], ["AssetID", "ValuationDateKey"], "AssetSnapshotID"),
    ]
    return reduce(DataFrame.unionByName, parts)


def nav_restatement_log(nav: DataFrame) -> DataFrame:
    """Each NAVID delivered more than once: first and current NAV, change and statuses."""
    fields = F.struct("FundID", "ValuationDateKey", "LoadedAt", "NAV", "NAVCHF", "ValuationStatus")
    per_id = nav.groupBy("NAVID").agg(
        F.countDistinct("LoadedAt").alias("deliveries"),
        F.min_by(fields, F.col("LoadedAt")).alias("_first"),
        F.max_by(fields, F.col("LoadedAt")).alias("_current"),
    )
    return per_id.where(F.col("deliveries") > 1).select(
        F.col("NAVID").alias("nav_id"),
        F.col("_current.FundID").alias("fund_id"),
        F.col("_current.ValuationDateKey").alias("valuation_date_key"),
        "deliveries",
        F.col("_first.LoadedAt").alias("first_loaded_at"),
        F.col("_current.LoadedAt").alias("current_loaded_at"),
        F.col("_first.NAV").alias("first_nav"),
        F.col("_current.NAV").alias("current_nav"),
        (F.col("_current.NAV") - F.col("_first.NAV")).cast("decimal(38,2)").alias("nav_change"),
        (F.col("_current.NAVCHF") - F.col("_first.NAVCHF")).cast("decimal(38,2)").alias("nav_change_chf"),
        F.col("_first.ValuationStatus").alias("first_status"),
        F.col("_current.ValuationStatus").alias("current_status"),
    )
