"""The quarter-end close and its stored tables."""

import os
from decimal import Decimal

import pytest
from fixtures import cashflow, frame, fund, valuation

from navline.plans import star
from navline.plans.closing import close_quarter, held_funds, published_funds
from navline.sources.store import TableStore

Q3, Q4 = 20250930, 20251231


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _close(spark, store, as_of, flows, values, assets=(), snapshots=()):
    return close_quarter(
        store, as_of, frame(spark, "funds", [fund(1), fund(2), fund(2), fund(3)]),
        star.fact_nav(frame(spark, "nav", values)), star.fact_cashflows(frame(spark, "cashflows", flows)),
        frame(spark, "assets", list(assets)), frame(spark, "asset_snapshots", list(snapshots)),
    )


@pytest.fixture()
def store(spark, scratch):
    return TableStore(spark, os.path.join(scratch, "store"))


FLOWS = [cashflow(1, 20240101, "-100", "-100"), cashflow(1, 20251001, "50", "50"), cashflow(1, 20260101, "7", "7"),
         cashflow(2, 20250230, "-10", "-10"), cashflow(2, 20240101, "-10", None)]
VALUES = [valuation(1, 1, Q3, "90", "90"), valuation(2, 1, Q4, "80", "80"), valuation(3, 1, Q4, "70", "70"), valuation(4, 2, Q4, "5", "5")]


def test_funds_are_published_or_held_with_reasons(spark, store):
    assets = [dict(AssetID=a, FundID=f, EntryDateKey=20240101, ExitDateKey=x)
              for a, f, x in ((1, 1, None), (2, 1, Q4), (3, 2, None), (3, 2, None), (4, 2, 20260301))]
    result = _close(spark, store, Q4, FLOWS, VALUES, assets, [dict(AssetID=1, ValuationDateKey=Q4), dict(AssetID=3, ValuationDateKey=Q3)])
    assert {r.fund_id: tuple(r)[1:] for r in result.collect()} == {
        1: (3, 0, 0, True, Decimal(70), Decimal(100), Decimal(50), Decimal("1.2")),
        2: (4, 2, 2, False, None, None, None, None),
        3: (None, 0, 0, False, None, None, None, None),
    }
    assert {r.fund_id: r.reasons for r in held_funds(store, Q4).collect()} == {
        2: ["assets without a value", "incomplete cashflows"], 3: ["no valuation"],
    }


def test_a_close_changes_its_own_quarter_alone(spark, store):
    assert published_funds(store, Q3) is None
    _close(spark, store, Q3, FLOWS, VALUES)
    third = _rows(published_funds(store, Q3))
    assert third == [(1, 1, Decimal(90), Decimal(100), Decimal(0), Decimal("0.9"))]
    first = _rows(_close(spark, store, Q4, FLOWS, VALUES).where("published"))
    assert _rows(_close(spark, store, Q4, FLOWS, VALUES).where("published")) == first
    _close(spark, store, Q4, [*FLOWS, cashflow(1, 20240101, "-60", "-60")], VALUES)
    assert _rows(published_funds(store, Q4))[0][3] == Decimal(160)
    assert _rows(published_funds(store, Q3)) == third


def test_a_stop_between_the_parts_leaves_the_last_close(spark, store, monkeypatch):
    _close(spark, store, Q4, FLOWS, VALUES)
    before = _rows(published_funds(store, Q4))
    write = store.write_part

    def stop(version, part, df, partition_by=None):
        if part == "held":
            raise RuntimeError("stopped by the test")
        write(version, part, df, partition_by)

    monkeypatch.setattr(store, "write_part", stop)
    with pytest.raises(RuntimeError, match="stopped by the test"):
        _close(spark, store, Q4, [*FLOWS, cashflow(1, 20240101, "-60", "-60")], VALUES)
    assert _rows(published_funds(store, Q4)) == before
