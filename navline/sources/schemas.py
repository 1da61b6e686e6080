"""Declared schemas and landing contracts of the ten raw extracts.

Each raw table is declared once, column by column: its Spark type, whether the
landing contract lets it be NULL, and the maximum length in characters of a text
column.  The same declaration drives the typed read (no schema inference), the
per-row landing checks and the contract-violation report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

BIGINT = T.LongType()
INT = T.IntegerType()
STRING = T.StringType()
MONEY = T.DecimalType(19, 2)
RATE = T.DecimalType(18, 6)
FEE_RATE = T.DecimalType(10, 6)
SHARE = T.DecimalType(18, 10)
LOADED_AT = T.TimestampNTZType()


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = True
    max_length: int | None = None


def _req(name, dtype, max_length=None):
    return Column(name, dtype, True, max_length)


def _opt(name, dtype, max_length=None):
    return Column(name, dtype, False, max_length)


@dataclass(frozen=True)
class TableContract:
    name: str
    columns: tuple[Column, ...]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def key(self) -> str:
        return self.columns[0].name


FUNDS = TableContract("funds", (
    _req("FundID", BIGINT), _req("FundCode", STRING, 50), _req("FundName", STRING, 255),
    _req("VintageYear", INT), _req("Strategy", STRING, 100), _opt("SubStrategy", STRING, 255),
    _opt("Geography", STRING, 100), _opt("SectorFocus", STRING, 255),
    _req("BaseCurrency", STRING, 10), _req("ReportingCurrency", STRING, 10),
    _req("FundSize", MONEY), _req("FundSizeFXDateKey", INT), _req("FundSizeFXRateToCHF", RATE),
    _req("FundSizeCHFAtFinalClose", MONEY), _req("FirstCloseDate", INT),
    _req("FirstCloseDateKey", INT), _req("FinalCloseDate", INT), _req("FinalCloseDateKey", INT),
    _req("InvestmentPeriodYears", INT), _req("FundLifeYears", INT),
    _req("MgmtFeeRateIP", FEE_RATE), _req("MgmtFeeRatePostIP", FEE_RATE),
    _req("CarryRate", FEE_RATE), _req("PreferredReturnRate", FEE_RATE),
    _opt("CommitmentStyle", STRING, 100), _opt("Manager", STRING, 255),
    _opt("Domicile", STRING, 100), _opt("Status", STRING, 100), _opt("ESGArticle", STRING, 100),
))

INVESTORS = TableContract("investors", (
    _req("InvestorID", BIGINT), _req("InvestorCode", STRING, 50), _req("InvestorName", STRING, 255),
    _opt("InvestorType", STRING, 100), _opt("InvestorChannel", STRING, 100),
    _opt("Region", STRING, 100), _opt("Country", STRING, 100), _opt("BaseCurrency", STRING, 10),
    _opt("CommitmentBucket", STRING, 100), _opt("RelationshipStartYear", INT),
    _opt("OnboardingOffice", STRING, 100), _opt("ESGPreference", STRING, 100),
    _opt("TaxStatus", STRING, 100), _opt("InvestorStatus", STRING, 100),
))

COMMITMENTS = TableContract("commitments", (
    _req("CommitmentID", BIGINT), _req("CommitmentRef", STRING, 100), _req("FundID", BIGINT),
    _req("FundCode", STRING, 50), _req("InvestorID", BIGINT), _req("InvestorCode", STRING, 50),
    _req("CommitmentDate", INT), _req("CommitmentDateKey", INT), _req("CommitmentAmount", MONEY),
    _req("CommitmentCurrency", STRING, 10), _req("FXRateToCHF", RATE),
    _req("CommitmentAmountCHF", MONEY), _req("CommitmentPctOfFund", SHARE),
    _opt("ClosingRound", STRING, 100), _opt("CommitmentStatus", STRING, 100),
    _opt("SideLetterFlag", STRING, 20), _opt("MostFavoredNationFlag", STRING, 20),
    _opt("CoInvestmentRightsFlag", STRING, 20), _opt("FeeTermsBucket", STRING, 100),
    _opt("RecordSource", STRING, 100),
))

CASHFLOWS = TableContract("cashflows", (
    _req("CashflowID", BIGINT), _req("CashflowRef", STRING, 100), _req("FundID", BIGINT),
    _req("FundCode", STRING, 50), _opt("AssetID", BIGINT), _opt("AssetCode", STRING, 50),
    _req("Date", INT), _req("DateKey", INT), _req("NoticeDate", INT), _req("NoticeDateKey", INT),
    _req("DueDate", INT), _req("DueDateKey", INT), _req("Type", STRING, 50),
    _req("CashflowCategory", STRING, 100), _req("Amount", MONEY), _req("Currency", STRING, 10),
    _req("FXRateToCHF", RATE), _req("AmountCHF", MONEY), _opt("Quarter", STRING, 20),
    _opt("Status", STRING, 50), _opt("BatchID", STRING, 100), _req("LoadedAt", LOADED_AT),
))

INVESTOR_CASHFLOWS = TableContract("investor_cashflows", (
    _req("InvestorCashflowID", BIGINT), _req("InvestorCashflowRef", STRING, 100),
    _req("CashflowID", BIGINT), _req("CashflowRef", STRING, 100), _req("FundID", BIGINT),
    _req("FundCode", STRING, 50), _req("InvestorID", BIGINT), _req("InvestorCode", STRING, 50),
    _req("Date", INT), _req("DateKey", INT), _req("Type", STRING, 50),
    _req("CashflowCategory", STRING, 100), _req("Amount", MONEY), _req("Currency", STRING, 10),
    _req("FXRateToCHF", RATE), _req("AmountCHF", MONEY), _req("CommitmentSharePct", SHARE),
    _opt("Status", STRING, 50), _opt("AllocationMethod", STRING, 255),
))

NAV = TableContract("nav", (
    _req("NAVID", BIGINT), _req("FundID", BIGINT), _req("FundCode", STRING, 50),
    _req("ValuationDate", INT), _req("ValuationDateKey", INT), _opt("QuarterEnd", STRING, 20),
    _req("NAV", MONEY), _req("Currency", STRING, 10), _req("FXRateToCHF", RATE),
    _req("NAVCHF", MONEY), _req("UnfundedCommitment", MONEY), _req("UnfundedCommitmentCHF", MONEY),
    _opt("ValuationStatus", STRING, 100), _opt("QuarterSequence", INT), _req("LoadedAt", LOADED_AT),
))

ASSETS = TableContract("assets", (
    _req("AssetID", BIGINT), _req("AssetCode", STRING, 50), _req("FundID", BIGINT),
    _req("FundCode", STRING, 50), _req("AssetName", STRING, 255), _opt("AssetType", STRING, 100),
    _opt("InvestmentType", STRING, 100), _opt("Sector", STRING, 100), _opt("SubSector", STRING, 100),
    _opt("Region", STRING, 100), _opt("Country", STRING, 100), _req("Currency", STRING, 10),
    _req("EntryDate", INT), _req("EntryDateKey", INT), _req("EntryFXRateToCHF", RATE),
    _req("EntryCost", MONEY), _req("EntryCostCHF", MONEY), _opt("ReservedFollowOn", MONEY),
    _opt("ExitDate", INT), _opt("ExitDateKey", INT), _opt("RealizationStatus", STRING, 100),
    _opt("GrossMOICTarget2025", RATE), _opt("ESGTheme", STRING, 100), _opt("SponsorType", STRING, 100),
))

ASSET_SNAPSHOTS = TableContract("asset_snapshots", (
    _req("AssetSnapshotID", BIGINT), _req("AssetID", BIGINT), _req("AssetCode", STRING, 50),
    _req("FundID", BIGINT), _req("FundCode", STRING, 50), _req("ValuationDate", INT),
    _req("ValuationDateKey", INT), _opt("QuarterEnd", STRING, 20), _opt("AssetStatus", STRING, 100),
    _req("CumulativeInvested", MONEY), _req("CumulativeInvestedCHF", MONEY),
    _req("CumulativeProceeds", MONEY), _req("CumulativeProceedsCHF", MONEY),
    _req("FairValue", MONEY), _req("FairValueCHF", MONEY), _req("Currency", STRING, 10),
    _req("FXRateToCHF", RATE), _opt("GrossMOIC", RATE),
))

FX_RATES = TableContract("fx_rates", (
    _req("FXRateID", BIGINT), _req("DateKey", INT), _req("Date", INT),
    _req("FromCurrency", STRING, 10), _req("ToCurrency", STRING, 10), _opt("FXRateType", STRING, 50),
    _req("FXRate", RATE), _req("InverseRate", SHARE), _req("MonthEndFlag", STRING, 20),
    _req("QuarterEndFlag", STRING, 20), _opt("SourceNote", STRING, 255),
))

DATE_DIM = TableContract("date_dim", (
    _req("DateKey", INT), _req("Date", INT), _req("DayNumber", INT), _req("DayName", STRING, 20),
    _req("DayOfWeekISO", INT), _req("WeekOfYear", INT), _req("Month", INT),
    _req("MonthName", STRING, 20), _req("MonthShort", STRING, 10), _req("Quarter", STRING, 20),
    _req("QuarterNum", INT), _req("Year", INT), _req("YearQuarter", STRING, 20),
    _req("YearMonth", STRING, 20), _req("MonthStartFlag", STRING, 20), _req("MonthEndFlag", STRING, 20),
    _req("QuarterStartFlag", STRING, 20), _req("QuarterEndFlag", STRING, 20),
    _req("YearStartFlag", STRING, 20), _req("YearEndFlag", STRING, 20), _req("IsWeekendFlag", STRING, 20),
))

# Landing order: reference data first, then the facts that point at it.
RAW_TABLES: tuple[TableContract, ...] = (
    FUNDS, INVESTORS, COMMITMENTS, CASHFLOWS, INVESTOR_CASHFLOWS, NAV, ASSETS, ASSET_SNAPSHOTS,
    FX_RATES, DATE_DIM,
)

CONTRACTS: dict[str, TableContract] = {t.name: t for t in RAW_TABLES}
