"""Greedy word-piece counts by one linear pass of an automaton over every distinct word.

The vocabulary is a trie over bytes.  A node's failure link leads to where matching goes on once the longest
pieces that its string starts with are cut off; how many those are is stored with the node.  Reading a
word then only adds up such counts: every byte is read once, and no piece is built.

Vocabularies are tables of ranks, one base64 piece and its number a line.  Words follow a space, as such
vocabularies have it; bytes without a piece of their own count as one piece.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words whose counts a task keeps before it starts anew.
KNOWN_WORDS = 500_000


Automaton = tuple[dict[int, int], list[int], list[int]]


def build_automaton(vocabulary: Iterable[bytes]) -> Automaton:
    """(step, fail, popped): the trie as node * 256 + byte -> node with root 0, failure links, and counts of
    the pieces that following a failure link cuts off."""
    pieces = {p for p in vocabulary if p} | {bytes([b]) for b in range(256)}
    step: dict[int, int] = {}
    below: list[list[tuple[int, int]]] = [[]]
    ends = set()
    for piece in pieces:
        node = 0
        for b in piece:
            to = step.get(node << 8 | b)
            if to is None:
                to = step[node << 8 | b] = len(below)
                below.append([])
                below[node].append((b, to))
            node = to
        ends.add(node)
    fail, popped = [0] * len(below), [0] * len(below)
    queue = deque([0])
    while queue:
        parent = queue.popleft()
        for b, node in below[parent]:
            queue.append(node)
            if node in ends:
                popped[node] = 1  # the whole string is one piece
                continue
            at, count = fail[parent], popped[parent]
            while (to := step.get(at << 8 | b)) is None:
                count += popped[at]
                at = fail[at]
            fail[node], popped[node] = to, count
    return step, fail, popped


def count_pieces(automaton: Automaton, word: bytes) -> int:
    """How many pieces longest-match-first cuts ``word`` into."""
    step, fail, popped = automaton
    node = total = 0
    for b in word:
        while (to := step.get(node << 8 | b)) is None:
            total += popped[node]
            node = fail[node]
        node = to
    while node:
        total += popped[node]
        node = fail[node]
    return total


def read_ranks(path: str) -> list[bytes]:
    """The pieces of a rank file."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def default_vocabulary() -> list[bytes]:
    """The pieces of ``byte_bpe_50k.tiktoken`` in the folder that the environment variable TOKENIZER_DIR names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def count_tokens(docs: DataFrame, vocabulary: Iterable[bytes], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_tokens) for every row of ``docs``; both are 0 for a NULL or wordless text."""
    shared = docs.sparkSession.sparkContext.broadcast(build_automaton(vocabulary))  # bounded by the vocabulary

    @F.pandas_udf("struct<n_words: long, n_tokens: long>")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton, known = shared.value, {}
        for texts in batches:
            out = []
            for t in texts:
                own = (t or "").encode().split()
                total = 0
                for w in own:
                    n = known.get(w)
                    if n is None:
                        if len(known) >= KNOWN_WORDS:
                            known.clear()
                        n = known[w] = count_pieces(automaton, b" " + w)
                    total += n
                out.append((len(own), total))
            yield pd.DataFrame(out, columns=["n_words", "n_tokens"])

    return docs.select(F.col(doc_id).alias("doc_id"), counts(F.col(text)).alias("n")).select("doc_id", "n.n_words", "n.n_tokens")
