"""Targets, taken words and shards on made-up documents with one huge source."""

from collections import defaultdict

import pytest

from navline.llm import mixing, shards


def many(n):
    rows = [(i, " ".join(["w"] * (1 + i * 7 % 40)), "en", None if i % 11 == 0 else f"s{i % 5 if i % 3 else 0}") for i in range(n)]
    return rows + [(n, None, None, None), (n + 1, "", "en", "s1"), (1, "w w", "en", "s1"), (1, "w w", "en", "s1")]


def slow_targets(sizes, weights=(1, 2, 3), most=3):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped, target = set(), {}
    while True:
        free = [s for s in order if s not in capped]
        left = sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        target = {s: most * sizes[s] for s in capped} | {s: left * weight[s] / max(1, sum(weight[f] for f in free)) for s in free}
        over = {s for s in free if target[s] > most * sizes[s]}
        if not over:
            return target
        capped |= over


def test_mix_meets_its_targets_and_repeats(documents):
    docs = documents(many(3000), extra=["copies"])
    mix = mixing.mix_sources(docs)
    rows = mix.collect()
    assert len(rows) == docs.count()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect()))
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    assert target == pytest.approx(slow_targets(size))
    assert all(abs(taken[s] - target[s]) <= 40 for s in size)
    copies = mixing.mixed_documents(docs)
    assert copies.columns == docs.columns
    assert copies.count() == sum(r["copies"] for r in rows)


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000, "c": 20, None: 5}, {"a": 0, "b": 0}, {"a": 1, "b": 1, "c": 1, "d": 100}, {"a": 7}])
def test_targets_against_repeated_sharing(spark, sizes):
    got = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    assert {r["source"]: r["target"] for r in got} == pytest.approx(slow_targets(sizes))


def test_shards_are_even_and_gapless(documents):
    docs = documents(many(3000), extra=["slot", "keys"])
    rows = shards.shard_documents(docs, shards=7).collect()
    assert len(rows) == 3004
    total, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        total[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert sorted(total) == list(range(7))
    assert max(total.values()) - min(total.values()) <= 4 * 88  # a few of the largest documents
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_equal_rows_are_shared_by_shards(documents):
    same = [(None, "the same text here", "en", "a")] * 3000
    rows = shards.shard_documents(documents(same + [(i, f"text {i}", "en", "b") for i in range(3000)]), shards=8).collect()
    total, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        total[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == 6000 and sorted(total) == list(range(8))
    assert max(total.values()) - min(total.values()) <= 4 * 26  # a few rows
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_empty_tables(documents):
    assert mixing.mix_sources(documents([])).count() == 0
    assert shards.shard_documents(documents([])).count() == 0


def test_texts_without_an_id_of_their_own_all_stay(documents):
    rows = [(None, f"text {i}", "en", "a") for i in range(50)] + [(7, f"other {i}", "en", "a") for i in range(50)]
    mixed = mixing.mixed_documents(documents(rows)).collect()  # a single source is taken once
    assert sorted(r["text"] for r in mixed) == sorted(text for _, text, _, _ in rows)
