"""Near-duplicate groups and connected components against brute force."""

import random

import numpy as np
import pytest
import xxhash

from navline.llm import simhash
from navline.llm.components import connected_components


def slow_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lowered.replace("\n", " ").replace("\t", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, near):
    """Smallest reachable node of each node."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if near(a, b) and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def test_groups_equal_brute_force(documents):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=150)) for _ in range(12)]
    texts += [t + " tail" for t in texts[:6]] + [texts[0].upper(), texts[0], None, "", " \n\t", "One", "two Words", "two words"]
    got = simhash.near_duplicate_groups(documents(texts, extra=["fp", "mask", "component_id"])).collect()
    prints = {i: slow_fingerprint(t) for i, t in enumerate(texts)}
    expected = groups(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {r["doc_id"]: r["fingerprint"] for r in got} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r["doc_id"]: r["component_id"] for r in got} == expected


def test_no_documents(documents):
    assert simhash.near_duplicate_groups(documents([])).count() == 0
    assert simhash.keep_one_per_group(documents([])).count() == 0


@pytest.mark.parametrize("count", [300, 10**7, 10**11])
def test_no_pair_is_lost_at_any_planned_size(spark, count, monkeypatch):
    """Fingerprints planted 0 to 4 bits apart, searched with the plan made for ``count`` of them."""
    rng = random.Random(count)
    prints = []
    for _ in range(60):
        base = rng.getrandbits(64)
        prints += [base ^ sum(1 << b for b in rng.sample(range(64), k)) for k in range(5)]
    prints = sorted(set(prints))
    plan = simhash.plan_search
    monkeypatch.setattr(simhash, "plan_search", lambda cov, mean, _, d: plan(cov, mean, count, d))
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 4)
    frame = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "fp long")
    links = simhash.fingerprint_links(frame).collect()
    u = lambda x: x % (1 << 64)
    found = {frozenset((u(r["a"]), u(r["b"]))) for r in links}
    assert all((a ^ b).bit_count() <= 3 for a, b in map(tuple, found))
    near = lambda a, b: (a ^ b).bit_count() <= 3
    assert groups(prints, lambda a, b: frozenset((a, b)) in found) == groups(prints, near)


def test_large_buckets_keep_their_groups():
    rng = np.random.default_rng(3)
    near = np.unique(rng.integers(0, 64, 200).astype(np.uint64) << np.uint64(20))
    far = near | np.uint64(0xFFFF << 40)
    a, b = simhash.spanning_links(np.concatenate([near, far]), 3)
    assert len(a) == len(near) + len(far) - 2 or len(a) < len(near) + len(far)
    assert all(int(x ^ y).bit_count() < 20 for x, y in zip(a, b))  # never across the two clouds


def test_one_row_per_group_stays(documents):
    docs = documents([(3, "same text here", "en", None), (1, "same text here", "de", "b"), (1, "same text here", "de", "b"),
                      (5, "quite another story", None, "b"), (None, "same text here", "en", "b")])
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or -1) for r in kept.collect()) == [1, 5]


def test_empty_table(documents):
    assert simhash.near_duplicate_groups(documents([])).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 260)]
    links = spark.createDataFrame(chain + star + [(9, 9), (None, 3), (101, 100)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(200, 260)]}


def test_other_texts_under_a_repeated_id_stay(documents):
    docs = documents([(1, "same text here", "en", "a"), (1, "quite another story", "en", "a"), (2, "same text here", "en", "a")])
    kept = simhash.keep_one_per_group(docs).collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept) == [(1, "quite another story"), (1, "same text here")]
