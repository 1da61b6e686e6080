"""Date-key helpers.

A date key is a ``yyyyMMdd`` integer.  It is valid only when it has exactly eight
digits and names a real calendar day; anything else gives NULL and never fails
the job (20200230, 2020033, 0 and -1 are all NULL).

Helpers come in two forms: ``*_sql`` returns a Spark SQL expression string, for
wide projections built with ``selectExpr`` in a single call, and the Column form
wraps it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_from_key_sql(key: str) -> str:
    """SQL for the date of the ``yyyyMMdd`` integer expression ``key``, NULL when it is not a real day."""
    return f"CASE WHEN {key} BETWEEN 10000101 AND 99991231 THEN try_to_date(CAST({key} AS STRING), 'yyyyMMdd') END"


def date_from_key(key: str) -> Column:
    """Parse a ``yyyyMMdd`` integer key column into a date, NULL when it is not a real day."""
    return F.expr(date_from_key_sql(key))


def year_quarter_sql(date: str) -> str:
    """SQL for the quarter label such as ``2019 Q2``; NULL for a NULL date."""
    return f"CASE WHEN {date} IS NOT NULL THEN concat(CAST(year({date}) AS STRING), ' Q', CAST(quarter({date}) AS STRING)) END"


def year_quarter(date: str) -> Column:
    return F.expr(year_quarter_sql(date))


def key_from_date(date) -> Column:
    """``yyyyMMdd`` integer key of a date."""
    col = F.col(date) if isinstance(date, str) else date
    return F.date_format(col, "yyyyMMdd").cast("int")
