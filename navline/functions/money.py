"""Exact decimal arithmetic for money, multiples and shares.

Money stays decimal end to end.  Ratios widen both operands to decimal(38,10) and
divide, which Spark types as decimal(38,6) rounded half up; a zero or NULL
denominator gives NULL instead of an error.

Arguments are column names or Spark SQL expressions (strings); each helper
builds one expression, so wide projections cost one call into the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RATIO_OPERAND = "decimal(38,10)"
RATIO = "decimal(38,6)"
CUMULATIVE = "decimal(38,2)"
MONEY = "decimal(19,2)"


def ratio_sql(numerator: str, denominator: str) -> str:
    return (
        f"CAST(try_divide(CAST(({numerator}) AS {RATIO_OPERAND}), CAST(({denominator}) AS {RATIO_OPERAND})) AS {RATIO})"
    )


def safe_ratio(numerator: str, denominator: str) -> Column:
    """numerator / denominator as decimal(38,6), rounded half up; NULL on a 0 or NULL denominator."""
    return F.expr(ratio_sql(numerator, denominator))


def money_sql(expression: str) -> str:
    return f"CAST(({expression}) AS {CUMULATIVE})"


def paid_in_sql(amount: str) -> str:
    """Size of a negative amount (money paid in by investors), else 0; NULL gives 0."""
    return f"CAST(CASE WHEN {amount} < 0 THEN -{amount} ELSE 0 END AS {MONEY})"


def distribution_sql(amount: str) -> str:
    """A positive amount (money distributed), else 0; NULL gives 0."""
    return f"CAST(CASE WHEN {amount} > 0 THEN {amount} ELSE 0 END AS {MONEY})"


def paid_in_part(amount: str) -> Column:
    """Size of a negative amount, NULL otherwise; for use inside sums."""
    return F.expr(f"CASE WHEN {amount} < 0 THEN -{amount} END")


def distribution_part(amount: str) -> Column:
    """A positive amount, NULL otherwise; for use inside sums."""
    return F.expr(f"CASE WHEN {amount} > 0 THEN {amount} END")


def sum_or_zero(c) -> Column:
    """Sum that treats NULLs as nothing and an empty group as 0, typed decimal(38,2)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0)).cast(CUMULATIVE)


def money_times_share_sql(money: str, share: str) -> str:
    """Exact product of an amount and a share (a fraction below 100), rounded half up to cents.

    Narrowing the share to decimal(12,10) keeps the product at decimal(32,12), so
    Spark computes it exactly before the single rounding step.
    """
    return f"CAST(round(CAST({money} AS {MONEY}) * CAST({share} AS decimal(12,10)), 2) AS {CUMULATIVE})"


def money_times_share(money: str, share: str) -> Column:
    return F.expr(money_times_share_sql(money, share))
