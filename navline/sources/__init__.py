"""Raw extracts: declared schemas, typed reads, landing and stored tables."""

from navline.sources.extracts import RawTables, read_extract
from navline.sources.schemas import CONTRACTS, RAW_TABLES

__all__ = ["CONTRACTS", "RAW_TABLES", "RawTables", "read_extract"]
