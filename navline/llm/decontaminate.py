"""Benchmark passages in documents, exact or with a few edits.

A passage of an item with at most k edits leaves at least one of k + 1 pieces of the item untouched.  All
pieces of all items go into one multi-pattern automaton; one pass over a text finds every exact piece hit.
Where pieces hit, Myers' bit-parallel algorithm measures the least edit distance between the item and any
passage around them.  Lower and upper case and the kind and amount of white space are not edits.  Short items are
only looked for as they are, between word boundaries: with edits they would turn up by chance.

The automaton is built from at most ``ITEM_CHARS`` characters of items; a larger benchmark is processed in
several such blocks, each against all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ITEM_CHARS = 4_000_000
LEAKS = "array<struct<item_id: long, edits: int, at: int>>"
#: Letters of scripts that put no spaces between words: Thai to Tibetan, Burmese, Khmer, kana and Han.
UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")

#: An item's id, its plain text, the edits allowed, and whether it must stand between word boundaries.
Item = tuple[int | None, str, int, bool]


def plain(text: str) -> str:
    return " ".join(text.lower().split())


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """``item`` cut into ``edits`` + 1 pieces of near-equal length, each with its offset."""
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def closest_passage(item: str, text: str) -> tuple[int, int]:
    """The least edit distance of ``item`` to any passage of ``text``, and where the first such passage ends."""
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    at: dict[str, int] = {}
    for i, c in enumerate(item):
        at[c] = at.get(c, 0) | 1 << i
    up, down, score = full, 0, len(item)
    best, end = score, 0
    for i, c in enumerate(text):
        x = at.get(c, 0) | down
        same = (((up + (x & up)) ^ up) | x) & full
        less, more = up & same, down | (full & ~(up | same))
        if more & top:
            score += 1
        elif less & top:
            score -= 1
        x = more << 1
        down = x & same
        up = ((less << 1) | ~(x | same)) & full
        if score < best:
            best, end = score, i + 1
    return best, end


def splits_word(text: str, at: int) -> bool:
    """Whether the characters before and after offset ``at`` belong to one word."""
    pair = text[at - 1 : at + 1] if at else ""
    return len(pair) == 2 and pair[0].isalnum() and pair[1].isalnum() and not UNSPACED.search(pair)


def find_leaks(text: str, automaton, items: list[Item]) -> list[tuple[int | None, int, int]]:
    """(item_id, edits, offset in the plain text) of every item with a passage in ``text`` within its edits."""
    text = plain(text)
    starts: dict[int, set[int]] = {}
    for end, owners in automaton.iter(text):
        for k, offset, length in owners:
            starts.setdefault(k, set()).add(end + 1 - length - offset)
    out = []
    for k, found in starts.items():
        item_id, item, edits, whole = items[k]
        if whole:
            at = min((s for s in found if not splits_word(text, s) and not splits_word(text, s + len(item))), default=None)
            if at is not None:
                out.append((item_id, 0, at))
            continue
        best, spans = (edits + 1, 0), []
        for start in sorted(found):  # hits whose surroundings overlap are measured together
            lo, hi = max(0, start - edits), start + len(item) + edits
            if spans and lo <= spans[-1][1]:
                spans[-1][1] = hi
            else:
                spans.append([lo, hi])
        for lo, hi in spans:
            distance, end = closest_passage(item, text[lo:hi])
            best = min(best, (distance, max(0, lo + end - len(item))))
        if best[0] <= edits:
            out.append((item_id, *best))
    return sorted(out, key=lambda leak: (leak[0] is None, leak[0] or 0, *leak[1:]))


def leak_finder(items: list[Item]):
    """A column function from a text to its leaks of ``items``."""

    @F.pandas_udf(LEAKS)
    def leaks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        owners: dict[str, list[tuple[int, int, int]]] = {}
        for k, (_, item, edits, _) in enumerate(items):
            for offset, piece in pieces(item, edits):
                owners.setdefault(piece, []).append((k, offset, len(piece)))
        automaton = ahocorasick.Automaton()
        for piece, own in owners.items():
            automaton.add_word(piece, own)
        automaton.make_automaton()
        for texts in batches:
            yield pd.Series([find_leaks(t, automaton, items) if t else [] for t in texts], dtype=object)

    return leaks


def benchmark_blocks(
    benchmark: DataFrame, item_id: str, text: str, edit_rate: float, least_chars: int
) -> Iterator[list[Item]]:
    """All items with text, in lists of at most about ``ITEM_CHARS`` characters."""
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(text).alias("t")).where("t IS NOT NULL")
    chars = items.agg(F.sum(F.length("t"))).first()[0] or 0
    blocks = 1 + 2 * chars // ITEM_CHARS if chars > ITEM_CHARS else 1
    for k in range(blocks):
        own = items.where(F.pmod(F.xxhash64("id", "t"), F.lit(blocks)) == k).distinct().collect()
        texts = [(i, p) for i, p in ((i, plain(t)) for i, t in own) if p]
        block = [(i, p, int(len(p) * edit_rate) if len(p) >= least_chars else 0, len(p) < least_chars) for i, p in texts]
        if block:
            yield block


def leak_columns(
    benchmark: DataFrame, text: Column, item_id: str = "item_id", item_text: str = "text",
    edit_rate: float = 0.08, least_chars: int = 40,
) -> list[Column]:
    """For each block of the benchmark, the leaks in ``text`` as an array of (item_id, edits, at)."""
    return [leak_finder(b)(text) for b in benchmark_blocks(benchmark, item_id, item_text, edit_rate, least_chars)]


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """(doc_id, item_id, edits, at): one row for each row of ``docs`` and benchmark item it holds a passage of.

    A passage counts within ``edit_rate`` edits per character of the item; ``at`` is its offset in the text
    with white space collapsed.  Items under ``least_chars`` characters count only without edits and as whole
    words.  Items without an id are reported with a NULL item_id.  NULL and empty texts hold nothing.  Repeated rows are reported each.
    """
    found = docs.select(F.col(doc_id).alias("doc_id"), F.lit(None).cast(LEAKS).alias("l"))
    found = found.limit(0)
    for column in leak_columns(benchmark, F.col(text), **options):
        found = found.union(docs.select(F.col(doc_id), column))
    return found.select("doc_id", F.explode("l").alias("l")).select("doc_id", "l.item_id", "l.edits", "l.at")


def remove_leaking(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that hold no passage of the benchmark."""
    for column in leak_columns(benchmark, F.col(text), **options):
        docs = docs.where(F.size(column) == 0)
    return docs
