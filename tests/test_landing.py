"""Landing: typed CSV and Parquet reads, quarantine, atomic reload."""

import os

import pytest
import support

from navline.sources.extracts import read_extract
from navline.sources.landing import land, landed, quarantine, tag_rows
from navline.sources.schemas import FUNDS, INVESTORS, RAW_TABLES
from navline.sources.store import TableStore

HEADER = ",".join(c.name for c in INVESTORS.columns)


def _write(path, text):
    with open(path, "w", encoding="utf-8-sig") as fh:
        fh.write(text)


def test_csv_with_bom_quotes_and_empty_required_field(spark, scratch):
    # Investor rows made up for the test: a quoted comma with doubled quotes, and a missing required name.
    csv = os.path.join(scratch, "investors.csv")
    _write(csv, HEADER + "\n"
           '1,I1,"x, ""y""",Pension,Direct,Europe,CH,CHF,Large,2015,Zurich,Yes,Exempt,Active\n'
           "2,I2,,Pension,Direct,Europe,CH,CHF,Large,2015,Zurich,No,Exempt,Active\n")
    df = read_extract(spark, csv, INVESTORS, "csv")
    rows = {r["InvestorID"]: r for r in df.collect()}
    assert rows[1]["InvestorName"] == 'x, "y"'
    assert rows[2]["InvestorName"] is None

    store = TableStore(spark, os.path.join(scratch, "store"))
    version = land(store, spark, csv, INVESTORS, "csv")
    assert [r["InvestorID"] for r in landed(store, version, INVESTORS).collect()] == [1]
    bad = quarantine(store, version, INVESTORS).collect()
    assert [(r["InvestorID"], r["failed_checks"]) for r in bad] == [(2, ["InvestorName:not_null"])]


def test_landing_keeps_values_and_repeats(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    source = os.path.join(support.data_dir("odd"), "funds.parquet")
    version = land(store, spark, source, FUNDS)
    out = landed(store, version, FUNDS)
    con = support.duck(support.data_dir("odd"))
    expected = support.scalar(con, "SELECT COUNT(*) FROM funds")
    assert out.count() + quarantine(store, version, FUNDS).count() == expected
    assert out.columns == FUNDS.column_names


def test_rerun_is_identical_and_failed_run_keeps_previous(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    source = os.path.join(support.data_dir("odd"), "funds.parquet")
    first = land(store, spark, source, FUNDS)
    second = land(store, spark, source, FUNDS)
    assert sorted(landed(store, first, FUNDS).collect()) == sorted(landed(store, second, FUNDS).collect())
    assert store.current("raw", "funds") == second
    with pytest.raises(Exception):
        land(store, spark, os.path.join(scratch, "missing.parquet"), FUNDS).count()
    assert store.current("raw", "funds") == second


def test_landing_job_reads_a_csv_extract(spark, scratch):
    from navline import jobs

    # Investor rows made up for the test, delivered as CSV instead of Parquet.
    _write(os.path.join(scratch, "investors.csv"), HEADER + "\n"
           "7,I7,Alpha LP,Pension,Direct,Europe,CH,CHF,Large,2015,Zurich,Yes,Exempt,Active\n"
           "8,I8,Beta LP,Family Office,Placement,Europe,DE,EUR,Small,2019,Zurich,No,Taxable,Active\n")
    landed_rows = jobs.land_investors(spark, scratch).orderBy("InvestorID").collect()
    assert [(r["InvestorID"], r["InvestorName"]) for r in landed_rows] == [(7, "Alpha LP"), (8, "Beta LP")]


def test_ensure_creates_once_and_leaves_an_existing_table(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    created = store.ensure("raw", "funds", FUNDS.schema)
    assert store.read_part(created).count() == 0
    assert store.ensure("raw", "funds", FUNDS.schema) == created
    landed_version = land(store, spark, os.path.join(support.data_dir("odd"), "funds.parquet"), FUNDS)
    assert store.ensure("raw", "funds", FUNDS.schema) == landed_version


def test_all_failed_checks_are_named_in_order(spark):
    # Fund rows made up for the test: nothing filled in but a code that is too long, and characters that take several bytes.
    rows = [(1, "x" * 51), (2, "\u00e9" * 50)]
    short = spark.createDataFrame(rows, "FundID long, FundCode string")
    funds = short.selectExpr(*[c if c in short.columns else f"CAST(NULL AS STRING) AS `{c}`" for c in FUNDS.column_names])
    missing = [f"{c.name}:not_null" for c in FUNDS.columns if c.required and c.name not in short.columns]
    found = {r["FundID"]: r["failed_checks"] for r in tag_rows(funds, FUNDS).collect()}
    assert found == {1: [*missing, "FundCode:max_length"], 2: missing}


@pytest.mark.parametrize("contract", RAW_TABLES, ids=lambda c: c.name)
def test_landing_checks_are_compiled(spark, scratch, contract):
    """Rows are checked in compiled code: an interpreted check costs more than reading and writing the row."""
    path = os.path.join(scratch, f"{contract.name}.parquet")
    spark.createDataFrame([], contract.schema).write.parquet(path)
    plan = tag_rows(read_extract(spark, path, contract), contract)._jdf.queryExecution().executedPlan().toString()
    steps = [line for line in plan.splitlines() if "Project [" in line]
    assert steps and all("*(" in line for line in steps)
