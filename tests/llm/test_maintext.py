"""Main text of pages built from known articles, so that the articles must come back exactly."""

import random

import pytest

from navline.llm import maintext

SCHEMA = "page_id long, url string, html string, text string, host int"
WORDS = "river stone light &amp; &eacute;t&eacute; cloud 5&nbsp;km x&lt;y green road of the and in".split()


def article(rng, blocks=6):
    """Blocks of made-up prose as HTML, and as the text they stand for."""
    raw = [" ".join(rng.choices(WORDS, k=rng.randint(5, 30))) for _ in range(blocks)]
    plain = [b.replace("&amp;", "&").replace("&eacute;", "é").replace("&nbsp;", " ").replace("&lt;", "<") for b in raw]
    return raw, "\n".join(plain)


def semantic(rng, raw):
    """A page whose elements say what they are, with an unclosed paragraph and no end of the body."""
    noise = " ".join(rng.choices(WORDS, k=40))
    return (
        f"<!DOCTYPE html><html><head><title>{raw[0]}</title><script>var a='</p><p>no</p>';</script><style>p>b{{}}</style></head><body>"
        f"<header>Site</header><nav><ul><li><a href=/a>{noise}</a><li>b</ul></nav><!-- <p>no</p> --><div class='ad-3 top'>{noise}</div>"
        f"<article><h1>{raw[0]}</h1><p>{'<p>'.join(raw[1:])}<form><label>Mail</label><input></form><aside>{noise}</aside>"
        f"<section id=comments><p>{noise}</p></section></article><footer>&copy; {noise}</footer>"
    )


def unnamed(rng, raw):
    """A page of plain containers, told apart only by comparison with its host's other pages."""
    return (
        "<html><body><div><div>Our shop sells fine tools of all kinds</div>"
        f"<div><h2>{raw[0]}</h2><p>All orders are shipped within two days.</p>" + "".join(f"<p>  {b}\n</p>" for b in raw[1:])
        + "</div><div><a href=x>Home</a> <a href=y>Contact</a></div></div></body></html>"
    )


@pytest.mark.parametrize("build", [semantic, unnamed])
def test_articles_come_back(spark, build):
    rng = random.Random(3)
    rows, expected = [], {}
    for i in range(40):
        raw, plain = article(rng)
        rows.append((i, f"https://{'ab'[i % 2]}.example.com/{i}", build(rng, raw), "x", 1))
        expected[i] = plain
    found = maintext.extract_main_text(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert found.columns == ["page_id", "url", "host", "text", "n_chars"]
    got = {r.page_id: r for r in found.collect()}
    assert {i: r.text for i, r in got.items()} == expected
    assert all(r.n_chars == len(r.text) for r in got.values())


def test_odd_pages(spark):
    rng = random.Random(4)
    raw, plain = article(rng)
    same = semantic(rng, raw)
    long, long_plain = article(rng, 5000)
    rows = [
        (1, None, same), (2, "no address", same), (3, "http://a.example", None), (4, "http://a.example", ""),
        (5, "http://a.example", "just text < 5"), (6, "http://a.example", "<p>cut <b"), (7, "http://a.example", "<div class=ad>buy</div>"),
        (8, "http://a.example", semantic(rng, long)), *[(9, "http://b.example/x", same)] * 12,
    ]
    found = maintext.extract_main_text(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == len(rows)
    assert texts == {1: plain, 2: plain, 3: "", 4: "", 5: "just text < 5", 6: "cut", 7: "", 8: long_plain, 9: plain}
    assert maintext.extract_main_text(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("page, text", [
    ("<table><tr><td>a<td>b<tr><td>c</table><p>d", "a\nb\nc\nd"),
    ("<p>one<br>two <i>th</i>ree</p>four", "one two three\nfour"),
    ("<div><p>in</div></div></span>out", "in\nout"),
    ("<a title='x>y' href=\"z\">link</a> text", "link text"),
    ("<script>if (a<b) '</scr'</script>after<style>", "after"),
])
def test_broken_markup(page, text):
    assert maintext.main_text(page, None) == text


def test_many_open_tags_take_linear_time():
    assert maintext.main_text("<a '" * 200_000, None) == ""
    assert maintext.main_text("<div>" * 3_000 + "deep", None) == "deep"
