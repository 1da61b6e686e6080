"""Pro-rata allocation to the cent with the remainder on the largest weight.

Each flow is split over its eligible weights (for example the commitments in
force on its date) in proportion to the weights.  Each part is rounded half up to
cents with exact integer arithmetic, and the cents left over, positive or
negative, go to the largest weight (ties: the smallest id), so the parts always
add up exactly to the flow.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pro_rata_allocate(
    pairs: DataFrame,
    flow_key: Sequence[str],
    amount: str,
    weight: str,
    weight_id: str,
    share_scale: int = 10,
) -> DataFrame:
    """Add ``share`` and ``allocated_amount`` to (flow, weight) pair rows.

    ``pairs`` has one row per flow and eligible weight; ``flow_key`` identifies
    the flow.  ``share`` is weight / total weight of the flow as
    decimal(38, share_scale) rounded half up, and ``allocated_amount`` is the
    flow's ``amount`` split by the weights to the cent, summing exactly to
    ``amount``.  A flow whose weights total 0 gets NULL parts.
    """
    by_flow = Window.partitionBy(*flow_key)
    largest_first = Window.partitionBy(*flow_key).orderBy(F.col(weight).desc(), F.col(weight_id).asc())
    unit = Decimal(1).scaleb(-share_scale)
    cents = (
        pairs.withColumn("_a", (F.col(amount) * 100).cast("decimal(38,0)"))
        .withColumn("_w", (F.col(weight) * 100).cast("decimal(38,0)"))
        .withColumn("_t", F.sum("_w").over(by_flow))
    )
    parts = cents.withColumn(
        "_p",
        F.when(
            F.col("_t") > 0,
            F.signum("_a").cast("int") * F.expr("(2 * abs(_a) * _w + _t) div (2 * _t)"),
        ),
    ).withColumn(
        "share",
        F.when(
            F.col("_t") > 0,
            F.expr(f"(2 * _w * {10 ** share_scale} + _t) div (2 * _t)").cast("decimal(27,0)") * F.lit(unit),
        ).cast(f"decimal(38,{share_scale})"),
    )
    topped = parts.withColumn("_left", F.col("_a") - F.sum("_p").over(by_flow)).withColumn(
        "_p",
        F.when(F.row_number().over(largest_first) == 1, F.col("_p") + F.col("_left")).otherwise(F.col("_p")),
    )
    return topped.withColumn(
        "allocated_amount", (F.col("_p").cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)")
    ).drop("_a", "_w", "_t", "_p", "_left")
