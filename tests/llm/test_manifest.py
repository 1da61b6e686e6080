"""The Merkle manifest against a plain version that builds the trees in lists."""

import hashlib

from pyspark.sql import functions as F

from navline.llm import manifest

VALUES = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    parts = ["-" if row[v] is None else f"{len(str(row[v]).encode())}:{row[v]}" for v in VALUES]
    return digest("".join(parts))


def tree(hashes):
    """The root of ``hashes`` and every leaf's siblings, level by level."""
    proofs, spans = [[] for _ in hashes], [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        runs = [range(i, min(i + 3, len(hashes))) for i in range(0, len(hashes), 3)]
        for run in runs:
            for k in run:
                others = ("".join(hashes[j] for j in run if j < k), "".join(hashes[j] for j in run if j > k))
                for i in spans[k]:
                    proofs[i].append(others)
        spans = [[i for k in run for i in spans[k]] for run in runs]
        hashes = [digest("".join(hashes[k] for k in run)) for run in runs]
    return hashes[0], proofs


def plain_manifest(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row["source"], []).append(row)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    subtrees = []
    for name in names:
        own = sorted((r["doc_id"] is not None, r["doc_id"] or 0, leaf(r)) for r in by_source[name])
        subtrees.append((own, *tree([h for _, _, h in own])))
    root, upper = tree([top for _, top, _ in subtrees])
    return [
        (i if known else None, h, top, root, tuple(below + above))
        for (own, top, proofs), above in zip(subtrees, upper) for (known, i, h), below in zip(own, proofs)
    ]


def test_manifest_equals_the_plain_one(documents):
    rows = [(i, f"text {i}\né", "en", s) for s, n in (("a", 29), ("b", 1), ("ä", 4), (None, 10)) for i in range(1000 * ord((s or " ")[0]), 1000 * ord((s or " ")[0]) + n)]
    rows += [(5, None, None, "a"), (5, None, None, "a"), (None, "", "de", "b"), (None, "x" * 200_000, "de", "c")]
    docs = documents(rows, extra=("leaf", "tree", "hash", "n"))
    found = manifest.dataset_manifest(docs, VALUES).collect()
    key = lambda r: (r[1], r[4])
    got = [(r.doc_id, r.leaf, r.subroot, r.root, tuple((s.before, s.after) for s in r.proof)) for r in found]
    assert sorted(got, key=key) == sorted(plain_manifest([r.asDict() for r in docs.collect()]), key=key)


def test_proof_leads_to_the_root_only_for_the_unchanged_row(documents):
    docs = documents([(i, f"line {i}\nmore", "en", "ab"[i % 2]) for i in range(40)])
    docs = docs.withColumn("other", manifest.row_digest(*[F.lit("x") if v == "text" else F.col(v) for v in VALUES]))
    proven = manifest.dataset_manifest(docs, VALUES, keep=("doc_id", "other"))
    rows = proven.select(
        (manifest.fold(F.col("leaf"), F.col("proof")) == F.col("root")).alias("same"),
        (manifest.fold(F.col("other"), F.col("proof")) == F.col("root")).alias("changed"),
    ).collect()
    assert len(rows) == 40 and all(r.same for r in rows) and not any(r.changed for r in rows)


def test_no_rows_and_a_single_row(documents):
    assert manifest.dataset_manifest(documents([]), VALUES).count() == 0
    one = manifest.dataset_manifest(documents([(1, "t", "en", "a")]), VALUES).first()
    assert one.leaf == one.subroot == one.root and one.proof == []
