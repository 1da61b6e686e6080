"""Quality rules: base counts of every text and its divergence from what its language looks like.

Two histograms describe a text: the shares of its character classes, and the shares of a language's most
common words, with one bin for all other words.  The same histograms over all documents of a language are
that language's reference; every language found has one, and its common words are counted, not listed.  A text
far from every reference by Jensen-Shannon distance (0 to 1, logarithms of base 2) in either histogram is
rejected.  Short texts scatter by chance, so each histogram only counts from a least length on.

Every verdict is made of column expressions on the row that holds the text; no text is shuffled.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navline.llm.common import carry, uncarry, words

SPACE, WORD = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]++"
SYMBOLS = r"[#*$%&|<>]"
#: Character classes with a pattern; white space, the symbols above and all other characters are classes too.
CLASSES = {"upper": r"\p{Lu}", "digit": r"\p{Nd}", "stop": r"[.!?]", "mark": r"""[,;:'"()/-]"""}
WINDOW = 8
BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each step is bound to a name by a lambda over a one-element array, so it is computed once per text.
_REPEATED = f"""
transform(array(transform(_words, w -> xxhash64(w))), w ->
  transform(array(transform(sequence(0, size(w) - {WINDOW}), i -> xxhash64({', '.join(f'w[i + {k}]' for k in range(WINDOW))}))), h ->
    if(size(array_distinct(h)) = size(h), 0L,
      transform(array(sort_array(transform(h, (x, i) -> struct(x AS x, i AS i)))), s ->
        transform(array(sort_array(transform(
            filter(s, (e, k) -> coalesce(e.x = get(s, k - 1).x, false) OR coalesce(e.x = get(s, k + 1).x, false)), e -> e.i))), p ->
          aggregate(transform(p, (a, k) -> least({WINDOW}, coalesce(get(p, k + 1) - a, {WINDOW}))), 0L, (n, x) -> n + x)
        )[0])[0]))[0])[0]
"""


def repeated_words(array_name: str) -> Column:
    """How many words of an array lie in windows of eight words that occur twice or more in it, the first included."""
    return F.expr(f"if(size({array_name}) < {WINDOW}, 0L, {_REPEATED.replace('_words', array_name)})")


class Reference(NamedTuple):
    """Shares of the character classes and of the most common words in all texts of a language."""

    classes: list[float]
    words: dict[str, float]


def _classes(text: Column, spaces: Column, symbols: Column) -> Column:
    """Counts per character class of ``text``, given how many separators and symbols it has."""
    counted = [F.regexp_count(text, F.lit(p)).cast("double") for p in CLASSES.values()]
    counted += [symbols.cast("double"), spaces.cast("double")]
    return F.array(*counted, F.length(text).cast("double") - sum(counted[1:], counted[0]))


def common_words(docs: DataFrame, text: str = "text", lang: str = "lang", most: int = 8) -> DataFrame:
    """(lang, word, n): the ``most`` words with the largest mean share of a text in each language, and their counts.

    Only words with a letter count.  By mean share every text has the same say, so that a long text full of one word does not make it common.
    """
    rows = docs.select(F.col(lang).cast("string").alias("lang"), words(F.col(text)).alias("w")).where("lang IS NOT NULL")
    each = rows.select("lang", F.expr("100000000 div greatest(1, size(w))").alias("share"), F.explode("w").alias("word"))
    counted = each.groupBy("lang", "word").agg(F.sum("share").alias("share"), F.count(F.lit(1)).alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("share"), "word"))
    return counted.where(F.col("word").rlike(r"\p{L}")).withColumn("place", place).where(F.col("place") <= most).select("lang", "word", "n")


def language_references(
    docs: DataFrame, text: str = "text", lang: str = "lang", most: int = 8, least_texts: int = 10
) -> dict[str, Reference]:
    """The reference of every language in ``docs`` that has at least ``least_texts`` texts with words.

    With fewer, a text would be compared with little more than itself, and junk could vouch for junk.
    """
    common: dict[str, dict[str, int]] = {}
    for name, word, n in common_words(docs, text, lang, most).collect():
        common.setdefault(name, {})[word] = n
    plain, n = F.coalesce(F.col("text"), F.lit("")), lambda pattern: F.regexp_count("text", F.lit(pattern))
    known = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL")
    measured = known.select("lang", n(WORD).alias("n"), _classes(plain, n(SPACE), n(SYMBOLS)).alias("classes"))
    sums = [F.sum(F.col("classes")[i]) for i in range(len(CLASSES) + 3)]
    found = measured.where("n > 0").groupBy("lang").agg(F.sum("n"), *sums, F.count(F.lit(1)).alias("texts")).where(
        F.col("texts") >= least_texts
    ).drop("texts").collect()
    return {
        name: Reference([x / sum(classes) for x in classes], {w: n / total for w, n in common[name].items()})
        for name, total, *classes in found if name in common
    }


def _distance(a: str, b: str) -> str:
    """SQL for the Jensen-Shannon distance of two arrays of shares."""
    term = lambda x: f"if({x} > 0, {x} * log2(2 * {x} / (a + b)), 0D)"
    return f"sqrt(greatest(0D, aggregate(zip_with({a}, {b}, (a, b) -> {term('a')} + {term('b')}), 0D, (s, x) -> s + x) / 2))"


def _tells(reference: Reference, limit: float) -> bool:
    """Whether a text without any of the language's common words is further than ``limit`` from it."""
    share = sum(reference.words.values())
    rest = 1 - share
    return math.sqrt(max(0.0, share + math.log2(2 / (1 + rest)) + (rest * math.log2(2 * rest / (1 + rest)) if rest > 0 else 0)) / 2) > limit


def _with_distances(rows: DataFrame, references: dict[str, Reference], word_limit: float) -> DataFrame:
    """``rows`` with the distances of the text's classes and common words to the nearest reference."""
    if not references:
        return rows.withColumns({"class_distance": F.lit(0.0), "word_distance": F.lit(None).cast("double")})
    listed = sorted({w for r in references.values() for w in r.words})
    # One character stands for each word; surrogates are skipped.
    codes = {w: chr(0x100 + i if 0x100 + i < 0xD800 else 0x900 + i) for i, w in enumerate(listed)}
    table = [
        {"lang": name, "classes": r.classes, "codes": [codes[w] for w in r.words],
         "words": [*r.words.values(), max(0.0, 1 - sum(r.words.values()))], "tells": _tells(r, word_limit)}
        for name, r in references.items()
    ]
    schema = "array<struct<lang: string, classes: array<double>, codes: array<string>, words: array<double>, tells: boolean>>"
    code_of = F.create_map(*[F.lit(x) for pair in codes.items() for x in pair])
    coded = F.array_join(F.transform(F.filter("_words", lambda w: w.isin(*codes)), lambda w: code_of[w]), "")
    count = "transform(r.codes, c -> (length(_coded) - length(replace(_coded, c, ''))) / greatest(1, n_words))"
    rest = "array(1D - aggregate(p, 0D, (s, x) -> s + x))"
    return rows.withColumns({"_known": F.from_json(F.lit(json.dumps(table)), schema), "_coded": coded}).withColumns({
        "class_distance": F.expr(
            "transform(array(transform(_classes, x -> x / greatest(1, coalesce(length(_text), 0)))), p -> "
            f"array_min(transform(_known, r -> {_distance('p', 'r.classes')})))[0]"
        ),
        "word_distance": F.expr(
            "if(exists(_known, r -> r.lang = _lang), array_min(transform(filter(_known, r -> r.tells OR r.lang = _lang), r -> "
            f"transform(array({count}), p -> {_distance(f'concat(p, {rest})', 'r.words')})[0])), NULL)"
        ),
    })


def assess(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    class_limit: float = 0.28,
    word_limit: float = 0.24,
    least_chars: int = 200,
    least_words: int = 100,
    least_doc_words: int = 20,
    repeat_percent: int = 30,
) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, class_distance,
    word_distance, base_failed and kept.

    ``base_failed`` marks fewer than ``least_doc_words`` words, or more than ``repeat_percent`` of the words
    inside repeated eight-word windows.  ``kept`` is false for those, and for texts of at least
    ``least_chars`` characters (``least_words`` words) whose nearest language reference is further than
    ``class_limit`` (``word_limit``).

    Any language's reference may vouch for a text, as ``lang`` can be wrong.  Only one whose common words are too
    rare to tell a text without them counts for texts of its own language alone.  Where ``lang`` is NULL the text may be
    in a language without reference: word_distance is NULL then and does not decide.

    A NULL text counts as empty and fails.  Without any document in a known language only the base rules
    decide.  Columns of ``docs`` named like a result are replaced.
    """
    references = language_references(docs, text, lang)
    results = [*BASE, "class_distance", "word_distance", "base_failed", "kept"]
    plain = F.coalesce(F.col("_text"), F.lit(""))
    packed = docs.select(carry(docs, "_row", results), F.col(text).alias("_text"), F.col(lang).cast("string").alias("_lang"))
    rows = packed.withColumn("_words", words(F.col("_text"))).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(plain, F.lit(SYMBOLS)).cast("long"),
    }).withColumn("_classes", _classes(plain, F.length(plain) - F.col("word_chars"), F.col("n_symbols")))
    rows = _with_distances(rows, references, word_limit)
    lines = F.filter(F.split(F.coalesce("_text", F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    rows = rows.withColumns({"_lines": lines, "n_repeat_words": repeated_words("_words")}).withColumn(
        "n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")
    )
    failed = (F.col("n_words") < least_doc_words) | (100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words"))
    far = ((F.length("_text") >= least_chars) & (F.col("class_distance") > class_limit)) | (
        (F.col("n_words") >= least_words) & (F.col("word_distance") > word_limit)
    )
    return uncarry(
        rows, "_row", *BASE, "class_distance", "word_distance",
        failed.alias("base_failed"), (~failed & ~F.coalesce(far, F.lit(False))).alias("kept"),
    )


def keep_good(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that ``assess`` keeps, with the columns of ``docs``."""
    whole = docs.select(F.struct("*").alias("_whole"), F.col(options.get("text", "text")).alias("text"),
                        F.col(options.get("lang", "lang")).alias("lang"))
    assessed = assess(whole, **{**options, "text": "text", "lang": "lang"})
    # An empty array drops the row like a filter would, but a filter would be pushed below the steps that
    # ``kept`` is made of, with each of them written out, and computed, wherever another one uses it.
    once = F.explode(F.when(F.col("kept"), F.array(F.lit(1))).otherwise(F.array().cast("array<int>")))
    return assessed.select("_whole", once).select("_whole.*")
