"""The investor register: how many investors back which strategies, and investors that may be registered twice."""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navline.functions.dates import date_from_key
from navline.functions.money import CUMULATIVE
from navline.operators.current import distinct_by_key, distinct_commitments, distinct_funds
from navline.sources.store import TableStore

GROUPS = ["strategy", "region", "year"]
#: Sketches with 2^14 registers are off by 0.8 % of the true count, as standard deviation.
SKETCH_BITS = 14


def investor_sketches(commitments: DataFrame, funds: DataFrame, investors: DataFrame) -> DataFrame:
    """Per strategy, region and year of commitment: the CHF committed and a mergeable sketch of the investors."""
    strategies = distinct_funds(funds).select("FundID", F.col("Strategy").alias("strategy"))
    regions = distinct_by_key(investors, "InvestorID").select("InvestorID", F.col("Region").alias("region"))
    known = distinct_commitments(commitments).withColumn("year", F.year(date_from_key("CommitmentDateKey")))
    return known.join(strategies, "FundID", "left").join(regions, "InvestorID", "left").groupBy(*GROUPS).agg(
        F.hll_sketch_agg("InvestorID", SKETCH_BITS).alias("investors"), F.sum("CommitmentAmountCHF").cast(CUMULATIVE).alias("committed_chf")
    )


def investor_reach(store: TableStore, commitments: DataFrame, funds: DataFrame, investors: DataFrame) -> DataFrame:
    """Different investors and CHF committed for every choice of strategy, region and year to group by.

    The finest groups are stored with their sketches; all roll-ups merge those, so an investor in several groups
    counts once and no roll-up reads the commitments again.
    """
    store.publish("reach", "investor_sketches", investor_sketches(commitments, funds, investors))
    stored = store.read("reach", "investor_sketches")
    chosen = [F.when(F.grouping(g) == 0, F.lit(g)) for g in GROUPS]
    rolled = stored.cube(*GROUPS).agg(
        F.concat_ws("+", *chosen).alias("level"),
        F.hll_sketch_estimate(F.hll_union_agg("investors")).alias("investor_count"), F.sum("committed_chf").cast(CUMULATIVE).alias("committed_chf"),
    )
    level = F.when(F.col("level") == "", "total").otherwise(F.col("level")).alias("level")
    return rolled.where("investor_count IS NOT NULL").select(level, *GROUPS, "investor_count", "committed_chf")


def _folded(name: str | None) -> str | None:
    """A name without case, accents, blanks and punctuation; None if nothing is left."""
    if name is None:
        return None
    plain = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return "".join(c for c in plain.lower() if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd") or None


def investor_name_matches(investors: DataFrame) -> DataFrame:
    """Investors whose folded name equals another's, or is one inserted, deleted or replaced character away.

    Equal names are counted as one.  Two names one error apart become equal when one character at the same place is
    left out of one or both, so each name is listed under itself and every such shorter form, and only names that
    share a form are compared.
    """
    fold = F.pandas_udf(lambda names: names.map(_folded, na_action=None), "string")
    known = distinct_by_key(investors, "InvestorID").select("InvestorID", fold("InvestorName").alias("name")).where("name IS NOT NULL")
    first_two = known.withColumn("_rank", F.row_number().over(Window.partitionBy("name").orderBy("InvestorID"))).where("_rank <= 2")
    least = first_two.groupBy("name").agg(F.min("InvestorID").alias("least"), F.max("InvestorID").alias("next"))
    names = known.groupBy("name").agg(F.count(F.lit(1)).alias("holders")).join(least, "name")

    shorter = "transform(sequence(1, length(name)), i -> struct(i AS at, concat(left(name, i - 1), substring(name, i + 1)) AS form))"
    forms = names.selectExpr("name", "holders", "least", f"inline(concat({shorter}, array(struct(0 AS at, name AS form))))")
    other = forms.selectExpr("name AS other", "holders AS other_holders", "least AS other_least", "at AS other_at", "form")
    pairs = forms.join(other, "form").where("name != other AND (at = other_at OR at = 0 OR other_at = 0)")
    similar = pairs.select("name", "other", "other_holders", "other_least").distinct().groupBy("name").agg(
        F.sum("other_holders").alias("similar"), F.min("other_least").alias("similar_least")
    )
    counted = names.join(similar, "name", "left").where("holders > 1 OR similar > 0")
    return known.join(counted, "name").selectExpr(
        "InvestorID AS investor_id", "name AS folded_name", "holders - 1 AS same_name_count",
        "coalesce(similar, 0L) AS similar_name_count",
        "CASE WHEN holders = 1 THEN similar_least WHEN InvestorID = least THEN next ELSE least END AS match_id",
    )
