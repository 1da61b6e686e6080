"""Base counts against a plain Python version, and verdicts on made-up texts."""

import random
import re
from collections import Counter

from navline.llm import quality

SPACE = r"[^\x20\x09-\x0D]"


def slow_counts(text):
    text = text or ""
    words = re.findall(SPACE + "+", text)
    lines = [x for x in text.split("\n") if re.search(SPACE, x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times, inside = Counter(windows), set()
    for i, w in enumerate(windows):
        if times[w] > 1:
            inside.update(range(i, i + 8))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_counts_equal_a_plain_version(documents):
    rng = random.Random(1)
    texts = [None, "", " \x0b ", "é𝄞  x", "a b c d e f g h " * 3, "x\n\nx\n \nx\r", "word " * 4000, "#a | <b>\n" * 5]
    texts += [" ".join(rng.choices("abc", k=n)) for n in (7, 8, 9, 40, 300)]
    rows = quality.assess(documents(texts, extra=["kept", "N_WORDS", "_row"])).collect()
    assert {r["doc_id"]: tuple(r[c] for c in quality.BASE) for r in rows} == {i: slow_counts(t) for i, t in enumerate(texts)}
    for r in rows:
        short = r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"]
        assert r["base_failed"] == short and not (short and r["kept"])


def test_noise_goes_and_prose_stays(documents):
    rng = random.Random(2)
    nouns = ["river", "house", "garden", "window", "letter", "winter", "paper", "market", "teacher", "bridge"]
    prose = [" ".join(f"{rng.choice(['the', 'of the', 'and', 'to the', 'in'])} {rng.choice(nouns)}{i % 37}" for i in range(150)) for _ in range(30)]
    noise = " ".join(f"{rng.choice(nouns)}{i}%%%" for i in range(150))
    docs = documents([*prose, noise])
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(30))


def test_without_references_and_rows(documents):
    words = " ".join(f"w{i}" for i in range(200))
    assert quality.assess(documents([(1, words, None, "a")])).first()["kept"]
    assert quality.assess(documents([])).count() == 0


def test_clean_texts_stay_in_any_language(documents):
    """Made-up sentences: each language has its own common words, and one has hardly any documents."""
    rng = random.Random(3)
    common = {"en": "the of and to in is that for", "pl": "i w się na nie z do że", "tr": "ve bir bu da için ile çok ne"}

    def sentence(lang):
        own = common[lang].split()
        return " ".join(w for i in range(80) for w in (rng.choice(own), f"{rng.choice(['dom', 'kitap', 'river'])}{'abcdefg'[i % 7]}{rng.choice('klmno')}"))

    rows = [(i, sentence(lang), lang, "a") for i, lang in enumerate(["en"] * 20 + ["pl"] * 10 + ["tr"] * 2)]
    unknown = " ".join(f"{rng.choice(['sana', 'talo', 'joki'])}{'abcdefg'[i % 7]}{rng.choice('klmno')}" for i in range(150))
    rows += [(40, unknown, None, "a"), (41, unknown, "en", "a"), (42, sentence("pl"), "en", "a")]
    kept = {r["doc_id"]: r["kept"] for r in quality.assess(documents(rows)).collect()}
    assert kept == {i: i != 41 for i in kept}


def test_junk_with_a_language_of_its_own_goes(documents):
    rng = random.Random(4)
    clean = [(i, " ".join(f"{rng.choice(['the', 'of', 'and'])} house{i % 37}{rng.choice('abc')}" for i in range(150)), "en", "a") for i in range(20)]
    junk = " ".join(f"%%{i}$$#" for i in range(150))
    docs = documents([*clean, (50, junk, "qq", "a"), (51, junk.replace("$", "&"), None, "a")])
    assert {r["doc_id"] for r in quality.assess(docs).where("kept").collect()} == set(range(20))
