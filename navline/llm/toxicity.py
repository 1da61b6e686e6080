"""Toxicity by a chain of linear classifiers over word beginnings.

Categories are predicted in a fixed order.  Each one's logistic model sees which informative words and word
beginnings a text has, and the scores of the categories before it.  While fitting, those earlier scores come
from models that did not see the document (out-of-fold), so that later models learn how far to trust them.

Models are fitted on a bounded sample of labelled documents (``most``, 12,000 by default); scoring covers every
whole text.  Words are runs of letters, lower-cased; a word counts as itself and by its first four, five and
six letters, which catches inflected insults.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navline.llm.sampling import sample_by_key

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6)


def features(text: str | None) -> set[str]:
    """The distinct words of ``text``, and word beginnings marked by a closing dash."""
    own = set(WORD.findall((text or "").lower()))
    return own | {w[:n] + "-" for w in own for n in BEGINNINGS if len(w) >= n}


@dataclass
class Chain:
    """Weights per category: one per feature, one per earlier category, and the intercept."""

    categories: list[str]
    vocabulary: dict[str, int]
    weights: list[np.ndarray]

    def scores(self, present: np.ndarray) -> np.ndarray:
        """Probabilities, a column per category, from rows of feature presence."""
        out = np.zeros((len(present), 0))
        for w in self.weights:
            out = np.hstack([out, predict(w, np.hstack([present, out]))[:, None]])
        return out


def predict(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 15) -> np.ndarray:
    """Ridge-regularised logistic regression by Newton steps; the last weight is the intercept.

    Without any positive label, or without labels, the chance is near zero for every text.
    """
    if not y.any():
        return np.append(np.zeros(x.shape[1]), -30.0)
    x = np.hstack([x, np.ones((len(x), 1))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + penalty * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


def fit_chain(present: np.ndarray, labels: np.ndarray, categories: Sequence[str], vocabulary: dict[str, int], folds: int = 4) -> Chain:
    """``present``: rows of feature presence; ``labels``: a 0/1 column per category, in order of the chain."""
    weights, earlier = [], np.zeros((len(present), 0))
    fold = np.arange(len(present)) % folds
    for k in range(labels.shape[1]):
        x, y = np.hstack([present, earlier]), labels[:, k].astype(float)
        weights.append(fit_logistic(x, y))
        held = np.zeros(len(x))
        for f in range(folds if k + 1 < labels.shape[1] else 0):
            held[fold == f] = predict(fit_logistic(x[fold != f], y[fold != f]), x[fold == f])
        earlier = np.hstack([earlier, held[:, None]])
    return Chain(list(categories), vocabulary, weights)


def informative_features(sample: DataFrame, categories: Sequence[str], per_category: int, least_docs: int = 5) -> list[str]:
    """The features whose presence tells most about each category, by the chi-squared statistic."""
    names = ["documents", *categories]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = [Counter() for _ in names]
        for batch in batches:
            for row in batch.itertuples(index=False):
                own = features(row[0])
                totals[0].update(own)
                for k, value in enumerate(row[1:], 1):
                    if value:
                        totals[k].update(own)
        yield pd.DataFrame([(f, *[t[f] for t in totals]) for f in totals[0]], columns=["feature", *names])

    schema = "feature string, " + ", ".join(f"`{n}` long" for n in names)
    counted = sample.select("text", *categories).mapInPandas(count, schema).groupBy("feature").agg(
        *[F.sum(n).cast("double").alias(n) for n in names]
    ).where(F.col("documents") >= least_docs).checkpoint()
    n, *with_label = sample.agg(F.count(F.lit(1)).cast("double"), *[F.sum(c).cast("double") for c in categories]).first()
    chosen: set[str] = set()
    for c, total in zip(categories, with_label):
        both, docs = F.col(c), F.col("documents")
        gap = both * n - docs * (total or 0.0)
        chi = gap * F.abs(gap) / (docs * (n + 1 - docs))  # signed: what speaks for the category comes first
        chosen |= {r[0] for r in counted.orderBy(chi.desc(), "feature").limit(per_category).collect()}
    return sorted(chosen)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], doc_id: str = "doc_id", text: str = "text",
    most: int = 12_000, per_category: int = 250,
) -> Chain:
    """A chain fitted on at most ``most`` labelled documents.

    ``labels`` has a 0/1 column for each category.  Labels without an id or with a NULL category are not used;
    an id labelled repeatedly counts as the most toxic.
    """
    known = labels.dropna(subset=[doc_id, *categories]).groupBy(F.col(doc_id).alias("id")).agg(*[F.max(c).alias(c) for c in categories])
    known = sample_by_key(known, "id", most)
    sample = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(known), "id").checkpoint()
    vocabulary = {f: i for i, f in enumerate(informative_features(sample, categories, per_category))}

    @F.pandas_udf("array<int>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(vocabulary[f] for f in features(t) if f in vocabulary) for t in texts], dtype=object)

    rows = sample.select("id", found("text"), *categories).orderBy("id").collect()
    present = np.zeros((len(rows), len(vocabulary)))
    for i, r in enumerate(rows):
        present[i, r[1]] = 1
    return fit_chain(present, np.array([r[2:] for r in rows]).reshape(len(rows), len(categories)), categories, vocabulary)


def score_toxicity(docs: DataFrame, chain: Chain, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, one probability per category) for every row of ``docs``; a NULL text scores like an empty one."""
    vocabulary, weights, categories = chain.vocabulary, chain.weights, chain.categories

    @F.pandas_udf(", ".join(f"`{c}` double" for c in categories))
    def score(texts: pd.Series) -> pd.DataFrame:
        present = np.zeros((len(texts), len(vocabulary)))
        for i, t in enumerate(texts):
            present[i, [vocabulary[f] for f in features(t) if f in vocabulary]] = 1
        return pd.DataFrame(Chain(categories, vocabulary, weights).scores(present), columns=categories)

    return docs.select(F.col(doc_id).alias("doc_id"), score(F.col(text)).alias("_s")).select("doc_id", *[F.col("_s")[c].alias(c) for c in categories])
