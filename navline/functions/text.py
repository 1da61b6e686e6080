"""Text normalisation used only where a query compares codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def currency_code(c) -> Column:
    """Currency code trimmed and upper-cased, so ' eur' and 'EUR' match."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(col))
