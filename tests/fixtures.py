"""Small raw tables built row by row for hand-computed cases.

All values are made up for the tests.  Builders fill every column of the
declared schema, so the jobs run on them exactly as on delivered extracts.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from navline.sources.schemas import CONTRACTS

LOADED = dt.datetime(2021, 6, 1, 12, 0, 0)


def _serial(key: int | None) -> int | None:
    if key is None:
        return None
    try:
        day = dt.date(key // 10000, key // 100 % 100, key % 100)
    except ValueError:
        return 0
    return (day - dt.date(1899, 12, 30)).days


def fund(fund_id=1, size="1000", size_chf="1100", currency="EUR", strategy="Buyout", vintage=2019, **kw):
    row = dict(
        FundID=fund_id, FundCode=f"F{fund_id}", FundName=f"Fund {fund_id}", VintageYear=vintage, Strategy=strategy,
        SubStrategy=None, Geography="Europe", SectorFocus=None, BaseCurrency=currency, ReportingCurrency="CHF",
        FundSize=Decimal(size), FundSizeFXDateKey=20191231, FundSizeFXRateToCHF=Decimal("1.100000"),
        FundSizeCHFAtFinalClose=Decimal(size_chf), FirstCloseDate=_serial(20190101), FirstCloseDateKey=20190101,
        FinalCloseDate=_serial(20191231), FinalCloseDateKey=20191231, InvestmentPeriodYears=5, FundLifeYears=10,
        MgmtFeeRateIP=Decimal("0.020000"), MgmtFeeRatePostIP=Decimal("0.015000"), CarryRate=Decimal("0.200000"),
        PreferredReturnRate=Decimal("0.080000"), CommitmentStyle=None, Manager="Manager", Domicile=None,
        Status="Investing", ESGArticle=None,
    )
    row.update(kw)
    return row


_next_id = [1000]


def cashflow(fund_id, key, amount, amount_chf, cashflow_id=None, loaded=LOADED, type_="CALL", **kw):
    if cashflow_id is None:
        _next_id[0] += 1
        cashflow_id = _next_id[0]
    row = dict(
        CashflowID=cashflow_id, CashflowRef=f"CF{cashflow_id}", FundID=fund_id, FundCode=f"F{fund_id}", AssetID=None,
        AssetCode=None, Date=_serial(key), DateKey=key, NoticeDate=_serial(key), NoticeDateKey=key, DueDate=_serial(key),
        DueDateKey=key, Type=type_, CashflowCategory="Capital", Amount=None if amount is None else Decimal(amount),
        Currency="EUR", FXRateToCHF=Decimal("1.100000"), AmountCHF=None if amount_chf is None else Decimal(amount_chf),
        Quarter=None, Status="Settled", BatchID=f"B{cashflow_id}", LoadedAt=loaded,
    )
    row.update(kw)
    return row


def valuation(nav_id, fund_id, key, nav, nav_chf, unfunded="0", loaded=LOADED, **kw):
    row = dict(
        NAVID=nav_id, FundID=fund_id, FundCode=f"F{fund_id}", ValuationDate=_serial(key), ValuationDateKey=key,
        QuarterEnd=None, NAV=Decimal(nav), Currency="EUR", FXRateToCHF=Decimal("1.100000"), NAVCHF=Decimal(nav_chf),
        UnfundedCommitment=Decimal(unfunded), UnfundedCommitmentCHF=Decimal(unfunded), ValuationStatus="Final",
        QuarterSequence=1, LoadedAt=loaded,
    )
    row.update(kw)
    return row


def commitment(commitment_id, fund_id, investor_id, key, amount, pct="0.1000000000", **kw):
    row = dict(
        CommitmentID=commitment_id, CommitmentRef=f"C{commitment_id}", FundID=fund_id, FundCode=f"F{fund_id}",
        InvestorID=investor_id, InvestorCode=f"I{investor_id}", CommitmentDate=_serial(key), CommitmentDateKey=key,
        CommitmentAmount=Decimal(amount), CommitmentCurrency="EUR", FXRateToCHF=Decimal("1.100000"),
        CommitmentAmountCHF=Decimal(amount), CommitmentPctOfFund=Decimal(pct), ClosingRound="First Close",
        CommitmentStatus=None, SideLetterFlag="No", MostFavoredNationFlag="No", CoInvestmentRightsFlag="No",
        FeeTermsBucket="Standard", RecordSource="test",
    )
    row.update(kw)
    return row


def calendar_rows(start: dt.date, end: dt.date) -> list[dict]:
    rows = []
    day = start
    while day <= end:
        rows.append(dict(
            DateKey=int(day.strftime("%Y%m%d")), Date=(day - dt.date(1899, 12, 30)).days, DayNumber=day.day,
            DayName=day.strftime("%A"), DayOfWeekISO=day.isoweekday(), WeekOfYear=day.isocalendar()[1],
            Month=day.month, MonthName=day.strftime("%B"), MonthShort=day.strftime("%b"),
            Quarter=f"Q{(day.month - 1) // 3 + 1}", QuarterNum=(day.month - 1) // 3 + 1, Year=day.year,
            YearQuarter=f"{day.year} Q{(day.month - 1) // 3 + 1}", YearMonth=day.strftime("%Y-%m"),
            MonthStartFlag="No", MonthEndFlag="No", QuarterStartFlag="No", QuarterEndFlag="No", YearStartFlag="No",
            YearEndFlag="No", IsWeekendFlag="Yes" if day.isoweekday() > 5 else "No",
        ))
        day += dt.timedelta(days=1)
    return rows


def frame(spark, table: str, rows: list[dict]):
    contract = CONTRACTS[table]
    return spark.createDataFrame([tuple(r.get(c) for c in contract.column_names) for r in rows], contract.schema)


def write_folder(spark, folder: str, tables: dict[str, list[dict]]) -> str:
    """Write each table as ``<folder>/<table>.parquet``; tables not given are written empty."""
    for name in CONTRACTS:
        frame(spark, name, tables.get(name, [])).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
