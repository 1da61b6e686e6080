"""Build the warehouse in dependency order: raw -> staging -> intermediate -> star -> mart.

Staging and intermediate models are views: lazy DataFrames registered under
their names, recomputed on read.  The six star tables and the mart are stored:
each is written as a new committed version (``TableStore``), so a rerun or a
restart after a stop replaces them whole and never appends twice.  Only row
counts come back to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from navline.plans import intermediate, mart, staging, star
from navline.sources.extracts import RawTables, extract_format, extract_path
from navline.sources.landing import land, landed
from navline.sources.schemas import CONTRACTS, RAW_TABLES
from navline.sources.store import TableStore

STAR_NAMESPACE = "mart"
MART_TABLE = "mart_fund_quarterly_performance"

_COUNTS = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])
_OBJECTS = T.StructType(
    [
        T.StructField("object_name", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def _store_table(store: TableStore, name: str, df: DataFrame, namespace: str = STAR_NAMESPACE) -> int:
    version = store.publish(namespace, name, df)
    store.register(namespace, name)
    return store.read_part(version).count()


def store_star_table(store: TableStore, raw, name: str) -> DataFrame:
    """Store one star table from ``raw`` as a new version and return the stored rows.

    The version only becomes current once it is written, so a failed run keeps the previous one.
    """
    version = store.publish(STAR_NAMESPACE, name, star.build_star(raw)[name])
    store.register(STAR_NAMESPACE, name)
    return store.read_part(version)


def publish_star(spark: SparkSession, store: TableStore, raw) -> DataFrame:
    """Store the six star tables from ``raw`` and return (table_name, row_count) per stored table."""
    tables = star.build_star(raw)
    counts = [(name, _store_table(store, name, tables[name])) for name in star.STAR_TABLES]
    return spark.createDataFrame(counts, _COUNTS)


def stored_star(store: TableStore) -> dict[str, DataFrame]:
    return {name: store.read(STAR_NAMESPACE, name) for name in star.STAR_TABLES}


def build_warehouse(spark: SparkSession, store: TableStore, folder: str, fmt: str = "auto") -> DataFrame:
    """Land the ten extracts of ``folder`` and build every layer; one row per built object."""
    built: list[tuple[str, str, int]] = []
    for contract in RAW_TABLES:
        table_fmt = extract_format(spark, folder, contract.name) if fmt == "auto" else fmt
        version = land(store, spark, extract_path(folder, contract.name, table_fmt), contract, table_fmt)
        built.append((f"land_{contract.name}", "raw", landed(store, version, CONTRACTS[contract.name]).count()))
    # Models read the extracts, as each does by itself: a quarantined correction still replaces the
    # version before it.
    raw = RawTables(spark, folder, fmt)

    views = {
        "stg_funds": ("staging", staging.stg_funds(raw.funds)),
        "stg_cashflows": ("staging", staging.stg_cashflows(raw.cashflows)),
        "stg_nav": ("staging", staging.stg_nav(raw.nav)),
        "int_fund_cashflows": ("intermediate", intermediate.int_fund_cashflows(raw.cashflows, raw.funds)),
        "j_curve": ("intermediate", intermediate.j_curve(raw.cashflows, raw.funds)),
        "int_fund_performance_snapshots": (
            "intermediate", intermediate.int_fund_performance_snapshots(raw.nav, raw.cashflows, raw.funds)
        ),
        "irr_inputs": ("intermediate", intermediate.irr_inputs(raw.nav, raw.cashflows, raw.funds)),
    }
    for name, (layer, df) in views.items():
        df.createOrReplaceTempView(name)
        built.append((name, layer, df.count()))

    tables = star.build_star(raw)
    for name in star.STAR_TABLES:
        built.append((name, "star", _store_table(store, name, tables[name])))

    facts = stored_star(store)
    performance = mart.mart_fund_quarterly_performance(
        facts["fact_nav"], facts["fact_cashflows"], facts["dim_fund"], facts["dim_date"]
    )
    built.append((MART_TABLE, "mart", _store_table(store, MART_TABLE, performance)))
    return spark.createDataFrame(built, _OBJECTS)
