"""Language identification by character language models with interpolated Kneser-Ney smoothing.

A text becomes a row of letters, lower-cased, with one space for every run of anything else.  Every task
counts the four-letter sequences of its own documents and Spark adds them up per language; all shorter
statistics follow from those.  Every language and every sequence is kept.  Their number follows from the
alphabets: it levels off as the corpus grows, so the models stay small beside the documents.

All models share one sorted array of packed sequences with a column of log probabilities per language, so
one binary search serves every language.  The language with the lowest mean cross-entropy wins.  A text whose
entropy is above what all but a few of all training documents of that language have is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER, BITS = 4, 16
CHUNK = 1_000_000
#: Stands for all letters beyond 16 bits; no character has this code.
OTHER = 0xFFFF


def letter_table() -> np.ndarray:
    """For each code point 0 if it is no letter, else its own code, or ``OTHER`` if that has more than 16 bits."""
    return np.array([min(c, OTHER) if chr(c).isalpha() else 0 for c in range(0x110000)], dtype=np.uint64)


def letters(text: str | None, table: np.ndarray) -> np.ndarray:
    """Codes of the letters of ``text``, with a zero for each run between them, before the first and after the last."""
    raw = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    codes = table[raw]
    keep = codes > 0
    keep[1:] |= codes[:-1] > 0
    keep[0] = True
    return codes[keep]


def sequences(codes: np.ndarray) -> np.ndarray:
    """Every letter with the three before it, packed into 64 bits; the first ones follow zeros."""
    padded = np.concatenate([np.zeros(ORDER - 1, dtype=np.uint64), codes[1:]])
    n = len(padded) - ORDER + 1
    out = np.zeros(n, dtype=np.uint64)
    for i in range(ORDER):
        out = (out << np.uint64(BITS)) | padded[i : i + n]
    return out


def _merge(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, dtype=int)
    return keys[starts], np.add.reduceat(counts, starts) if len(keys) else counts


def count_sequences(docs: DataFrame) -> DataFrame:
    """(lang, sequence, n) over all rows of ``docs`` (lang, text)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = letter_table()
        waiting: dict[str, list[np.ndarray]] = {}
        size: dict[str, int] = {}
        done: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def flush(lang: str) -> None:
            keys, counts = np.unique(np.concatenate(waiting.pop(lang)), return_counts=True)
            size.pop(lang)
            old = done.get(lang, (keys[:0], counts[:0]))
            done[lang] = _merge(np.concatenate([old[0], keys]), np.concatenate([old[1], counts]))

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                found = sequences(letters(text, table))
                waiting.setdefault(lang, []).append(found)
                size[lang] = size.get(lang, 0) + len(found)
                if size[lang] > CHUNK:
                    flush(lang)
        for lang in list(waiting):
            flush(lang)
        for lang, (keys, counts) in done.items():
            yield pd.DataFrame({"lang": lang, "sequence": keys.view(np.int64), "n": counts})

    return docs.mapInPandas(count, "lang string, sequence long, n long").groupBy("lang", "sequence").agg(F.sum("n").alias("n"))


class KneserNey:
    """Interpolated Kneser-Ney probabilities of one language from its counted sequences."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.levels = []
        keys, counts = _merge(keys, counts)
        for order in range(ORDER, 0, -1):
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = min(0.9, max(0.1, once / (once + 2 * twice))) if once and twice else 0.5
            heads, totals = _merge(keys >> np.uint64(BITS), counts)
            _, kinds = _merge(keys >> np.uint64(BITS), np.ones(len(keys), dtype=np.int64))
            self.levels.append((keys, counts, heads, totals, kinds, discount))
            # Shorter sequences count once for each letter that precedes them.
            keys, counts = _merge(keys & np.uint64((1 << BITS * (order - 1)) - 1), np.ones(len(keys), dtype=np.int64))
        self.letters = max(2, len(self.levels[-1][0]) + 1)

    def probability(self, wanted: np.ndarray, level: int = 0) -> np.ndarray:
        if level == ORDER:
            return np.full(len(wanted), 1 / self.letters)
        keys, counts, heads, totals, kinds, discount = self.levels[level]
        shorter = self.probability(wanted & np.uint64((1 << BITS * (ORDER - level - 1)) - 1), level + 1)
        count = _look_up(keys, counts, wanted)
        total = _look_up(heads, totals, wanted >> np.uint64(BITS))
        kind = _look_up(heads, kinds, wanted >> np.uint64(BITS))
        own = (np.maximum(count - discount, 0) + discount * kind * shorter) / np.maximum(total, 1)
        return np.where(total > 0, own, shorter)


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


@dataclass
class LanguageModels:
    """``table`` has the log probability of each of ``keys`` in each language; ``limits`` the highest accepted entropies."""

    languages: list[str]
    keys: np.ndarray
    table: np.ndarray
    models: list
    limits: np.ndarray

    def entropies(self, texts: pd.Series, letters_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Mean cross-entropy of every text (nats per letter) in every language, and which texts have letters."""
        out = np.full((len(texts), len(self.languages)), np.inf)
        for i, text in enumerate(texts):
            codes = letters(text, letters_of)
            if len(codes) < 2:
                continue
            total, found = np.zeros(len(self.languages)), sequences(codes)
            for start in range(0, len(found), CHUNK):
                part = found[start : start + CHUNK]
                at = np.minimum(np.searchsorted(self.keys, part), len(self.keys) - 1)
                seen = self.keys[at] == part
                total += self.table[at[seen]].sum(axis=0)
                if not seen.all():
                    total += [np.log(m.probability(part[~seen])).sum() for m in self.models]
            out[i] = -total / len(found)
        return out, np.isfinite(out[:, 0])


def fit_languages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
    accepted: float = 0.999,
) -> LanguageModels | None:
    """Models of every language in ``docs``, None without any text in a known language.

    All rows with a NULL language are left out.  A share of ``accepted`` of a language's training documents lies within
    its limit of rejection.
    """
    known = docs.select(F.col(doc_id).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text")).dropna(subset=["lang", "text"])
    found = count_sequences(known.select("lang", "text")).toPandas()
    if found.empty:
        return None
    languages = sorted(found["lang"].unique())
    keys = np.unique(found["sequence"].to_numpy(dtype=np.int64).view(np.uint64))
    models = []
    for name in languages:
        own = found[found["lang"] == name]
        models.append(KneserNey(own["sequence"].to_numpy(dtype=np.int64).view(np.uint64), own["n"].to_numpy(dtype=np.int64)))
    table = np.log(np.stack([m.probability(keys) for m in models], axis=1))
    fitted = LanguageModels(languages, keys, table, models, np.full(len(languages), np.inf))
    scored = score_languages(known, fitted, "id", keep=("lang",))
    right = scored.where(F.col("lang") == F.col("lang_pred")).groupBy("lang").agg(F.percentile_approx("entropy", accepted))
    for name, limit in right.collect():
        fitted.limits[languages.index(name)] = limit
    return fitted


def score_languages(
    docs: DataFrame, models: LanguageModels | None, doc_id: str = "doc_id", text: str = "text", keep: tuple[str, ...] = ()
) -> DataFrame:
    """(doc_id, lang_pred, score, entropy, rejected) and the columns ``keep`` for every row of ``docs``.

    ``score`` is between 0 and 1: how much more likely the language makes an average letter than the others do.
    A NULL text or one without letters is ``und`` with score 0 and is rejected, and so is all without models.
    Equal entropies go to the first language by name.
    """
    if models is None:
        models = LanguageModels([], np.zeros(0, np.uint64), np.zeros((0, 0)), [], np.zeros(0))
    parts = models.languages, models.keys, models.table, [m.levels for m in models.models], [m.letters for m in models.models], models.limits
    shared = docs.sparkSession.sparkContext.broadcast(parts)  # bounded by the alphabets

    @F.pandas_udf("lang_pred string, score double, entropy double, rejected boolean")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        languages, keys, table, levels, sizes, limits = shared.value
        own = []
        for level, size in zip(levels, sizes):
            model = KneserNey.__new__(KneserNey)
            model.levels, model.letters = level, size
            own.append(model)
        fitted, letters_of = LanguageModels(languages, keys, table, own, limits), letter_table()
        for texts in batches:
            out = pd.DataFrame({"lang_pred": "und", "score": 0.0, "entropy": np.nan, "rejected": True}, index=range(len(texts)))
            if languages:
                entropy, has = fitted.entropies(texts, letters_of)
                best = entropy.argmin(axis=1)
                least = entropy[np.arange(len(texts)), best]
                with np.errstate(invalid="ignore"):
                    share = 1 / np.exp(least[:, None] - entropy).sum(axis=1)
                out.loc[has, "lang_pred"] = np.array(languages, dtype=object)[best[has]]
                out.loc[has, "score"] = share[has]
                out.loc[has, "entropy"] = least[has]
                out.loc[has, "rejected"] = least[has] > limits[best[has]]
            yield out

    scored = docs.select(F.col(doc_id).alias("doc_id"), *keep, score(F.col(text)).alias("_s"))
    return scored.select("doc_id", *keep, "_s.lang_pred", "_s.score", "_s.entropy", "_s.rejected")
