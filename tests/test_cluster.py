"""Jobs that store tables return the same on a cluster whose warehouse is a folder mounted on every machine."""

import datetime as dt
from decimal import Decimal

import fixtures
import pytest
import support
from pyspark.sql import types as T

from navline import jobs
from navline.sources.schemas import CONTRACTS

STORING = [
    "allocation_matching", "dim_date", "build_warehouse", "fact_cashflows", "dim_investor", "dim_fund",
    "fact_commitments", "fact_nav", "incremental_mart_refresh", "investor_reach", "land_asset_snapshots",
    "land_assets", "land_cashflows", "land_commitments", "land_date_dim", "land_funds", "land_fx_rates",
    "land_investor_cashflows", "land_investors", "land_nav", "merge_cashflow_deliveries", "publish_star",
    "quarter_close", "stream_fund_quarter_flows",
]

#: By type; numbers are 1, so that all tables refer to each other, and date keys one day.
VALUES = {T.StringType: "1", T.DecimalType: Decimal(1), T.TimestampNTZType: dt.datetime(2025, 12, 31)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    value = lambda f: 20251231 if f.name.endswith("DateKey") else VALUES.get(type(f.dataType), 1)
    rows = {name: [{f.name: value(f) for f in contract.schema}] for name, contract in CONTRACTS.items()}
    return fixtures.write_folder(spark, str(tmp_path_factory.mktemp("extracts")), rows)


@pytest.mark.parametrize("name", STORING)
def test_stored_tables_on_a_cluster(spark, folder, monkeypatch, name):
    alone = support.rows_of_spark(getattr(jobs, name)(spark, folder))
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    assert alone
    assert support.rows_of_spark(getattr(jobs, name)(spark, folder)) == alone
