"""Removal of passages that already stand in an earlier document, or earlier in the same one.

A passage may be copied from the middle of a line on, so a text is taken as the lines of ``GRAM`` words that begin
at each of its words.  Winnowing keeps the smallest hash of every ``WINDOW`` lines in a row as fingerprints.  Neighbouring
fingerprints are no further apart than a line is long, so those that two copies share cover their passage without
gaps, but for up to ``WINDOW - 1`` words at either end.

Each fingerprint is joined with its first occurrence, never with all others, so a passage in a third of all documents
costs one row for each copy.  Fingerprints in a row that have an earlier occurrence form a run.  A run is extended both
ways, word by word, as far as the text around it agrees with the text around the first occurrence; runs of
``least_words`` words or more are deleted.  The first occurrence of a common phrase may stand in other surroundings, so
only passages of ``least_words + 2 * (WINDOW - 1)`` words are sure to go: fifty by default.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navline.llm.common import carry, spread, uncarry, written

GRAM, WINDOW = 16, 11
FINGERPRINTS = "ats array<int>, grams array<long>"
RUNS = "array<struct<a:int,b:int,left:long,left_at:int,right:long,right_at:int>>"
SURROUNDINGS = "array<struct<at:int,before:array<long>,after:array<long>>>"
AROUND = 32  # words on either side of an occurrence that a run can be extended by
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def word_hashes(words: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


def fingerprints(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the winnowed lines of a text; a text shorter than a line has none."""
    n = len(words) - GRAM + 1
    if n < 1:
        return np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64)
    upto = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(BASE, len(words)))])
    lines = (upto[GRAM:] - upto[:-GRAM]) * _powers(INVERSE, n)
    lines = (lines ^ (lines >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    lines ^= lines >> np.uint64(32)
    if n <= WINDOW:
        at = np.array([lines.argmin()])
    else:
        windows = np.lib.stride_tricks.sliding_window_view(lines, WINDOW)
        at = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    return at.astype(np.int32), lines[at].view(np.int64)


def _fingerprints(texts: pd.Series) -> pd.DataFrame:
    found = [fingerprints(word_hashes(t.lower().split())) for t in texts]
    return pd.DataFrame({"ats": [a for a, _ in found], "grams": [g for _, g in found]})


def merged(places: list[dict]) -> list[dict]:
    """Runs of a document's repeated lines: first word, word after the last, first occurrences of its outer lines."""
    runs: list[dict] = []
    for p in sorted(places, key=lambda p: p["at"]):
        if runs and p["at"] <= runs[-1]["b"]:
            runs[-1].update(b=p["at"] + GRAM, right=p["other"], right_at=p["other_at"])
        else:
            runs.append({"a": p["at"], "b": p["at"] + GRAM, "left": p["other"], "left_at": p["other_at"], "right": p["other"], "right_at": p["other_at"]})
    return runs


def _runs(places: pd.Series) -> pd.Series:
    return places.map(merged)


def _before(words: list[str], at: int) -> np.ndarray:
    return word_hashes(words[max(0, at - AROUND) : at][::-1]).view(np.int64)


def _after(words: list[str], at: int) -> np.ndarray:
    return word_hashes(words[at : at + AROUND]).view(np.int64)


def _surroundings(texts: pd.Series, places: pd.Series) -> pd.Series:
    """The words before and after the line at each place, nearest first."""
    out = []
    for text, ats in zip(texts, places):
        words = text.lower().split()
        out.append([{"at": int(at), "before": _before(words, at), "after": _after(words, at + GRAM)} for at in ats])
    return pd.Series(out)


def _same(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading entries agree."""
    n = min(len(a), len(b))
    apart = np.flatnonzero(a[:n] != b[:n])
    return int(apart[0]) if len(apart) else n


def cut_runs(text: str, runs: list[dict], least_words: int) -> tuple[str, int]:
    """``text`` without its ``runs``, extended as far as their surroundings agree, and how many words went."""
    words = text.lower().split()
    repeated = np.zeros(len(words), dtype=bool)
    for run in runs:
        a, b = run["a"], run["b"]
        a, b = a - _same(_before(words, a), np.asarray(run["before"])), b + _same(_after(words, b), np.asarray(run["after"]))
        repeated[a:b] = True
    edges = np.flatnonzero(np.diff(repeated, prepend=False, append=False))
    gone = [(a, b) for a, b in zip(edges[::2], edges[1::2]) if b - a >= least_words]
    if not gone:
        return text, 0
    starts = [m.start() for m in re.finditer(r"\S+", text)] + [len(text)]
    kept, at = [], 0
    for a, b in gone:
        kept.append(text[at : starts[a]])
        at = starts[b]
    return "".join([*kept, text[at:]]), int(sum(b - a for a, b in gone))


def repeated_runs(rows: DataFrame) -> DataFrame:
    """(key, runs) for each document with repeated lines, from ``rows`` (id, key, text): runs with what surrounds their first occurrence."""
    lines = rows.select("id", "key", F.pandas_udf(_fingerprints, FINGERPRINTS)("text").alias("f")).selectExpr("id", "key", "inline(arrays_zip(f.ats, f.grams)) AS (at, gram)")
    lines = written(lines)
    first = lines.groupBy("gram").agg(F.min(F.struct("id", "key", "at")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = lines.join(spread(first.drop("n")), "gram").where("key != first.key OR at != first.at")
    place = F.struct("at", F.col("first.key").alias("other"), F.col("first.at").alias("other_at"))
    runs = later.groupBy("key").agg(F.collect_set(place).alias("places")).select("key", F.inline(F.pandas_udf(_runs, RUNS)("places")))
    runs = written(runs)

    ends = runs.select(F.col("left").alias("other"), F.col("left_at").alias("at")).union(runs.select("right", "right_at"))
    wanted = written(ends.groupBy("other").agg(F.collect_set("at").alias("ats")))
    # Both sides grow with the corpus, so neither is broadcast, however few the documents.
    around = rows.select("key", "text").join(wanted.hint("merge"), F.col("key") == F.col("other")).select("other", F.inline(F.pandas_udf(_surroundings, SURROUNDINGS)("text", "ats")))
    around = written(around.dropDuplicates(["other", "at"]))
    before = around.select(F.col("other").alias("left"), F.col("at").alias("left_at"), "before")
    after = around.select(F.col("other").alias("right"), F.col("at").alias("right_at"), "after")
    known = runs.join(before, ["left", "left_at"]).join(after, ["right", "right_at"])
    return written(known.groupBy("key").agg(F.collect_list(F.struct("a", "b", "before", "after")).alias("runs")))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = 30) -> DataFrame:
    """``docs`` with the text cleaned of repeated runs, and ``words_removed`` (long).

    The first occurrence, by doc_id, then by a hash of the row, then by place, stays; NULL ids come first.  A NULL text
    stays NULL.  Different texts that share an id, or have none, are different documents.  Of rows equal in id and text one
    stays and the others lose all their words.  A copy of a whole document ends up empty.  Other columns stay as they are.
    """
    key = F.xxhash64(F.col(doc_id), F.col(text))
    rows = docs.where(F.col(text).isNotNull()).select(F.col(doc_id).alias("id"), key.alias("key"), F.col(text).alias("text"))
    runs = repeated_runs(rows)
    equal = written(rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("key").alias("_equal")))

    @F.pandas_udf("text string, gone long")
    def cut(texts: pd.Series, found: pd.Series, nth: pd.Series) -> pd.DataFrame:
        pairs = [
            (t, 0) if t is None else ("", len(t.split())) if k > 1 and len(t.split()) >= least_words else (t, 0) if r is None else cut_runs(t, r, least_words)
            for t, r, k in zip(texts, found, nth)
        ]
        return pd.DataFrame(pairs, columns=["text", "gone"])

    given = docs.select(carry(docs, "_row", (text, "words_removed")), key.alias("_key"), F.col(text).alias("_text"))
    # Equal rows are few, so they are taken out before the texts are shuffled to their runs.
    one_of_many = F.row_number().over(Window.partitionBy("_key").orderBy(F.lit(0)))
    copies = given.join(equal, F.col("_key") == F.col("_equal")).drop("_equal").withColumn("_nth", one_of_many)
    single = given.join(equal, (F.col("_key") == F.col("_equal")) & F.col("_text").isNotNull(), "left_anti").withColumn("_nth", F.lit(1))
    joined = single.union(copies.where("_text IS NOT NULL")).join(runs.hint("merge"), F.col("_key") == F.col("key"), "left")
    touched = F.col("runs").isNotNull() | (F.col("_nth") > 1)  # only these texts go to Python
    joined = joined.withColumn("_cut", cut(F.when(touched, F.col("_text")), "runs", "_nth"))
    cleaned = F.when(touched, F.col("_cut.text")).otherwise(F.col("_text"))
    return uncarry(joined, "_row", cleaned.alias(text), F.col("_cut.gone").alias("words_removed"))
