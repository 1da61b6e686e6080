"""Decontamination, licences, token counts, repeats, toxicity and languages on made-up texts."""

import random
import re
from collections import Counter

import pytest

from navline.llm import decontaminate, languages, licences, repeats, tokens, toxicity


def prose(seed, n, syllables="ka lo mi ren tu va sel dor pi nas"):
    rng, parts = random.Random(seed), syllables.split()
    words = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n)]
    return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(words))


def slow_distance(item, text):
    """Least edit distance of ``item`` to any passage of ``text``, by the full table."""
    row = list(range(len(item) + 1))
    best = row[-1]
    for c in text:
        new = [0]
        for i, d in enumerate(item, 1):
            new.append(min(row[i] + 1, new[-1] + 1, row[i - 1] + (c != d)))
        row, best = new, min(best, new[-1])
    return best


@pytest.mark.parametrize("seed", range(20))
def test_bit_parallel_distance_equals_the_full_table(seed):
    rng = random.Random(seed)
    item = "".join(rng.choices("abc", k=rng.randint(1, 80)))
    text = "".join(rng.choices("abcd", k=rng.randint(0, 200)))
    assert decontaminate.closest_passage(item, text)[0] == slow_distance(item, text)


def test_leaks_are_found_with_edits_and_only_then(documents, spark):
    items = [prose(i, 30) for i in range(4)]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (None, "x" * 99)], "item_id long, text string")
    changed = items[1].replace("ka", "ko", 3).upper().replace(" ", "\n ")
    texts = [prose(50, 200), f"{prose(51, 90)} {items[0]} {prose(52, 20)}", f"{prose(53, 10)} {changed}", None, "", items[2][: len(items[2]) // 2]]
    docs = documents(texts, extra=["item_id", "l"])
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in decontaminate.benchmark_leaks(docs, benchmark).collect()}
    assert found == {(1, 0): 0, (2, 1): 3}
    assert sorted(r["doc_id"] for r in decontaminate.remove_leaking(docs, benchmark).collect()) == [0, 3, 4, 5]
    assert decontaminate.benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_licences(documents):
    mit = " ".join(licences.TEMPLATES["MIT"][3].split())
    wrapped = "\n".join(mit[i : i + 80] for i in range(0, len(mit), 80))
    texts = ["Some words.\nreleased under the MIT licence", f"Intro\n\n{wrapped}\n\nrest", None, "", "MIT is a school.", "word " * 5000]
    found = licences.find_licences(documents(texts, extra=["grams"])).collect()
    assert {(r["doc_id"], r["licence"]) for r in found} == {(0, "MIT"), (1, "MIT")}


#: The head of licence files in their usual layout, with line breaks inside sentences and made-up owners.
LAYOUTS = {
    "MIT": """MIT License

Copyright (c) 2020 Some Owner

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
""",
    "Apache-2.0": """/*
 * Copyright 2020 Some Owner
 *
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *
 *     http://www.apache.org/licenses/LICENSE-2.0
 *
 * Unless required by applicable law or agreed to in writing, software
 * distributed under the License is distributed on an "AS IS" BASIS,
 * WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
 */""",
    "BSD": """Copyright (c) 2020, Some Owner

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
""",
    "GPL-3.0": """                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

 Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>

                            Preamble

  The GNU General Public License is a free, copyleft license for
software and other kinds of works.
""",
}


def test_licence_files_and_notices_inside_lines(documents):
    inline = "A small tool. This project is released under the MIT License; see LICENSE for details. Have fun."
    names = [*LAYOUTS, "MIT"]
    found = licences.find_licences(documents([*LAYOUTS.values(), inline])).collect()
    assert {(r["doc_id"], r["licence"]) for r in found} == set(enumerate(names))


def slow_bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))
    return set(zip(words, words[1:]))


def test_licences_equal_a_comparison_with_every_template(documents):
    rng = random.Random(8)
    templates = {"x": ("a b c d e f.", "b a"), "y": ("c d e. f a b\n\nd d e f a",)}
    pieces = ["a b c d e f ", "c d e ", "f a b ", "d d e f a ", "b ", "e ", ". ", "\n", "\n\n"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 20))) for _ in range(300)]
    known = [(n, slow_bigrams(p)) for n, ts in templates.items() for t in ts for p in {t, *t.split("\n\n")}]
    expected = set()
    for i, text in enumerate(texts):
        blocks = re.split(licences.BLANK_LINES, text)
        for passage in {*text.split("\n"), *blocks, *(s for b in blocks for s in re.split(licences.SENTENCE_END, b))}:
            own = slow_bigrams(passage)
            best = max((2 * len(own & grams) / max(1, len(own) + len(grams)), name) for name, grams in known)
            if best[0] >= 0.8:
                expected.add((i, best[1], round(best[0], 9), passage))
    found = licences.find_licences(documents(texts), templates=templates).collect()
    assert len(found) == len(expected) > 20
    assert {(r["doc_id"], r["licence"], round(r["similarity"], 9), r["passage"]) for r in found} == expected


def test_piece_counts_equal_longest_match(documents):
    rng = random.Random(4)
    vocabulary = {"".join(rng.choices("ab ", k=rng.randint(1, 6))).encode() for _ in range(60)}

    def slow(word):
        n = 0
        while word:
            size = next((k for k in range(len(word), 0, -1) if word[:k] in vocabulary), 1)
            word, n = word[size:], n + 1
        return n

    texts = [" ".join("".join(rng.choices("abc", k=rng.randint(1, 30))) for _ in range(20)) for _ in range(40)] + [None, "", " \n"]
    got = {r["doc_id"]: (r["n_words"], r["n_tokens"]) for r in tokens.count_tokens(documents(texts), vocabulary).collect()}
    assert got == {i: (len((t or "").split()), sum(slow(b" " + w.encode()) for w in (t or "").split())) for i, t in enumerate(texts)}


def test_repeated_passages_go_and_the_first_stays(documents):
    passage, line = prose(1, 63), "word" + " word".join(map(str, range(70)))
    own = [prose(s, 81) for s in range(10, 15)]
    texts = [own[0], f"{own[1]} {passage} {own[2]}", f"{own[3]}\n{passage}\n{line}", f"{own[4]}\n{line}\n", None, "", own[0], "Short. Line."]
    rows = {r["doc_id"]: r for r in repeats.remove_repeats(documents(texts, extra=["ranges", "_id"])).collect()}
    assert len(rows) == len(texts)
    assert rows[0]["text"] == own[0] and rows[1]["text"] == texts[1] and rows[6]["text"] == "" and rows[4]["text"] is None
    assert rows[2]["text"].split() == f"{own[3]} {line}".split() and rows[2]["words_removed"] == 63
    assert rows[3]["text"].split() == own[4].split() and rows[7]["words_removed"] == 0


def test_passages_copied_from_mid_sentence_go_too(documents):
    words = prose(1, 72).replace(".", "").split()
    # Sentences of eighteen words in two clauses; the copy starts and ends inside one.
    passage = " ".join(w + {8: ",", 17: "."}.get(i % 18, "") for i, w in enumerate(words))
    copied = " ".join(passage.split()[5:60])
    texts = [f"{prose(2, 40)} {passage} {prose(3, 40)}", f"{prose(4, 40)} so {copied} then {prose(5, 40)}", prose(6, 80)]
    gone = {r["doc_id"]: r["words_removed"] for r in repeats.remove_repeats(documents(texts)).collect()}
    assert gone[0] == gone[2] == 0 and gone[1] >= 45


def test_repeated_runs_equal_a_plain_search(documents):
    """Texts spliced from shared passages; a run of 50 words that an earlier text has must go, and no other word."""
    rng = random.Random(8)
    shared = [[f"p{p}w{i}" for i in range(rng.randint(60, 140))] for p in range(8)]
    texts = []
    for d in range(60):
        words = []
        for part in range(rng.randint(1, 4)):
            passage = rng.choice(shared)
            cut = rng.randint(0, len(passage) - 51)
            words += [f"d{d}q{part}w{i}" for i in range(rng.randint(0, 40))] + passage[cut : cut + rng.randint(31, 120)]
        texts.append(words)
    seen, seen_before = set(), []
    for words in texts:
        seen_before.append(set(seen))
        seen |= {tuple(words[i : i + 50]) for i in range(len(words) - 49)}
    found = {r.doc_id: r.text.split() for r in repeats.remove_repeats(documents([" ".join(w) for w in texts])).collect()}
    earlier = set()
    for d, words in enumerate(texts):
        left = found[d]
        lost = Counter(words) - Counter(left)
        assert all(w[0] == "p" for w in lost) and all(w in earlier or words.count(w) > 1 for w in lost)
        assert all(tuple(left[i : i + 50]) not in seen_before[d] for i in range(len(left) - 49))
        earlier |= set(words)


def test_rows_that_share_an_id_or_have_none(documents):
    passage = prose(1, 60)
    rows = [(1, f"{passage} {prose(2, 40)}"), (1, f"{prose(3, 144)}"), (2, f"{prose(4, 50)} {passage}"), (None, prose(5, 60)), (None, prose(5, 60)), (None, None)]
    found = repeats.remove_repeats(documents([(*r, "en", "a") for r in rows])).collect()
    gone = sorted((r.doc_id or 0, r.words_removed) for r in found)
    assert gone == [(0, 0), (0, 0), (0, 60), (1, 0), (1, 0), (2, 60)]


def test_toxic_texts_by_held_out_labels(documents, spark):
    # Made-up insults with changing endings, in made-up prose.
    texts = [prose(i, 60) + (f" grubb{'aeiou'[i % 5]}x {prose(i + 999, 5)}" if i % 4 == 0 else "") for i in range(400)]
    labels = spark.createDataFrame([(i, 0, int(i % 4 == 0)) for i in range(300)] + [(None, 0, 1), (5, None, 1)], "doc_id long, rude int, toxic int")
    docs = documents([*texts, None, ""])
    chain = toxicity.fit_toxicity(docs, labels, ["rude", "toxic"])
    scores = {r["doc_id"]: r["toxic"] for r in toxicity.score_toxicity(docs, chain).collect()}
    assert len(scores) == 402
    right = sum((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert right >= 98 and scores[400] < 0.5 and scores[401] < 0.5


def test_languages_of_held_out_texts(documents):
    kinds = {"aa": "ka lo mi ren tu va", "bb": "sch ung ein ber kei ach", "cc": "ção es nho dos ar mente"}
    rows = [(i, prose(i, 40, kinds[k]), k, "a") for i in range(60) for k in [list(kinds)[i % 3]]]
    models = languages.fit_languages(documents([*rows, (99, None, "aa", "a"), (98, "x", None, "a")]))
    new = [(i, prose(i + 500, 25, kinds[k]), None, "a") for i in range(30) for k in [list(kinds)[i % 3]]]
    odd = [(90, None, None, "a"), (91, "", None, "a"), (92, "12 34 !", None, "a"), (93, "漢字", None, "a")]
    got = {r["doc_id"]: r for r in languages.score_languages(documents([*new, *odd]), models).collect()}
    assert all(got[i]["lang_pred"] == list(kinds)[i % 3] and 0 < got[i]["score"] <= 1 for i in range(30))
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (90, 91, 92))
    assert got[93]["lang_pred"] in kinds and got[93]["rejected"]
    assert languages.fit_languages(documents([])) is None


def test_probabilities_sum_to_one():
    import numpy as np

    table = languages.letter_table()
    found = np.concatenate([languages.sequences(languages.letters(prose(i, 50), table)) for i in range(5)])
    model = languages.KneserNey(found, np.ones(len(found), dtype=np.int64))
    letters = np.unique(found & np.uint64(0xFFFF))
    heads = (found[:50] >> np.uint64(16)) << np.uint64(16)
    total = sum(model.probability(heads | c) for c in letters)
    assert np.all(total <= 1 + 1e-9) and np.all(total > 0.9)


def test_short_items_and_items_without_id_leak_too(documents, spark):
    items = [(1, "What is the capital of Australia?"), (2, "art"), (3, "首都是什么"), (4, " "), (None, prose(1, 30))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = ["Quiz: what is  the capital of Australia? Canberra.", "A party starts.", "Modern art.", "澳大利亚的首都是什么呢", f"so {items[4][1]} then", "none"]
    found = decontaminate.benchmark_leaks(documents(texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["edits"]) for r in found} == {(0, 1, 0), (2, 2, 0), (3, 3, 0), (4, None, 0)}
    assert sorted(r["doc_id"] for r in decontaminate.remove_leaking(documents(texts), benchmark).collect()) == [1, 5]


def test_letters_beyond_the_basic_plane():
    table = languages.letter_table()
    assert not languages.letters("\U0001f914 \U0001f923", table).any()
    assert languages.letters("a\U00020000", table).tolist() == [0, ord("a"), languages.OTHER, 0]


def test_a_passage_goes_though_its_common_phrase_stands_elsewhere_first(documents):
    for seed in range(5):
        own = [prose(1000 * seed + i, 10).replace(".", "") + "," for i in range(6)]
        texts = [f"{prose(seed + a, 81)} {' '.join(own)} {prose(seed + a + 1, 81)}" for a in (300, 600)]
        first = f"{prose(seed + 7, 81)} {' '.join(own[2:4])} {prose(seed + 8, 81)}"
        gone = {r["doc_id"]: r["words_removed"] for r in repeats.remove_repeats(documents([first, *texts])).collect()}
        assert gone == {0: 0, 1: 0, 2: 60}


def test_rare_language_survives_a_growing_corpus(documents):
    """Five documents of one language are learned beside 20 of another, and beside 600 long ones."""
    rare = [(i, prose(i, 40, "sch ung ein ber kei ach"), "bb", "a") for i in range(5)]
    new = documents([(1000 + i, prose(900 + i, 30, "sch ung ein ber kei ach"), None, "a") for i in range(5)])
    for others in (20, 600):
        models = languages.fit_languages(documents([*rare, *[(10 + i, prose(i, 400, "ka lo mi ren tu va"), "aa", "a") for i in range(others)]]))
        assert {r.lang_pred for r in languages.score_languages(new, models).collect()} == {"bb"}


def test_nothing_is_toxic_without_labels(documents, spark):
    docs = documents([prose(i, 40) for i in range(20)])
    for labels in ([], [(i, 0, 0) for i in range(20)]):
        chain = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, rude int, toxic int"), ["rude", "toxic"])
        assert all(r["toxic"] < 0.01 for r in toxicity.score_toxicity(docs, chain).collect())
