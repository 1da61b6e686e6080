"""The main text of web pages, by deducing each host's page template.

A page is read as tokens: its elements, each named by the path of tags and classes that leads to it, and its blocks of
text.  Over all pages of a host, tokens with the same occurrence vector (how often on which page) form an equivalence
class: the frame of the page, a menu's entries, the parts of an optional gallery.  A vector is kept as a sum of hashes
of (page, count), so a class is one aggregate, whatever the host's size.  Rare tokens are content and
dropped at once; what is left is bounded by the length of a page.

A class is valid on a page if its tokens stand there in the order they have on the host's other pages.  Valid
classes nest by the paths of their elements and give the template; what they leave open are its slots.  The main text
is what stands in the element that holds most of the host's text, without slots whose names tell menus,
adverts, comments and the like, and without text that the template itself holds.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navline.llm.common import carry, uncarry, written

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>",
    re.S,
)
NAMES = re.compile(r"""(?:^|[\s"'/])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[a-z]+")

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style title textarea iframe xmp noembed noframes".split())
HEAD = frozenset("head title meta link style script base noscript template".split())
CONTAINERS = frozenset("html body main article section div td center".split())
# Elements that an opening tag ends, up to the nearest of the elements that hold them.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
# Tags, and words in classes, ids and roles, of what is not the main text.
ASIDE_TAGS = frozenset(
    "head nav aside footer form button select textarea input menu dialog noscript template object svg canvas audio video".split()
) | RAW
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "notice notices notification alert popup modal overlay newsletter subscribe subscription signup login "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar aside masthead toolbar header footer share sharing social "
    "related recommended recommendations comment comments disqus reply replies respond discussion pagination pager "
    "copyright contentinfo complementary search widget".split()
)
MAIN_TAGS = frozenset({"article", "main"})
LEAST_PAGES = 8  # pages of a host that must all hold a text before it counts as the template's
PAGE = 1  # the token that every page has


class Element:
    """One kind of element of a page: all with the same path."""

    __slots__ = ("key", "parent", "tag", "aside", "main", "count", "place", "chars")

    def __init__(self, key: int, parent: Element | None, tag: str, aside: bool, main: bool, place: int):
        self.key, self.parent, self.tag, self.aside, self.main, self.place = key, parent, tag, aside, main, place
        self.count, self.chars = 0, 0


def _named(tag: str, rest: str) -> tuple[str, set[str]]:
    """A tag with its classes and id, figures aside, and the words they hold."""
    if "=" not in rest:
        return tag, set()
    values = [(a or b or c).lower() for _, a, b, c in NAMES.findall(rest)]
    words = {w for v in values for w in WORD.findall(v)}
    return " ".join([tag, *sorted(re.sub(r"\d+", "0", v) for v in values)]), words


def read_page(page: str) -> tuple[list[Element], list[tuple[Element, str, int]]]:
    """The kinds of elements of a page in order, and its blocks of text: element, text, characters in links."""
    root = Element(PAGE, None, "", False, False, 0)
    root.count = 1
    kinds, blocks, stack = {PAGE: root}, [], [root]
    pieces: list[str] = []
    linked, in_link = 0, False

    def end_block():
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append((stack[-1], text, min(linked, len(text))))
            at = stack[-1]
            while at is not None:
                at.chars += len(text) - min(linked, len(text))
                at = at.parent
        pieces.clear()
        linked = 0

    def add(raw: str):
        nonlocal linked
        if raw and not stack[-1].aside:
            text = html.unescape(raw)
            pieces.append(text)
            linked += len(text) if in_link else 0

    at, last = 0, page.rfind(">") + 1
    while True:
        found = TAG.search(page, at, last)
        if found is None:
            rest = page[at:]
            cut = re.search(r"<[a-zA-Z/!?]", rest)
            add(rest[: cut.start()] if cut else rest)
            break
        add(page[at : found.start()])
        at = found.end()
        if found["name"] is None:
            continue
        tag = found["name"].lower()
        if tag in INLINE:
            in_link = tag == "a" and not found["end"] if tag == "a" else in_link
            continue
        if tag == "br":
            add(" ")
            continue
        end_block()
        if found["end"]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag == tag:
                    del stack[k:]
                    break
                if stack[k].tag == "table" and tag not in ("html", "body"):
                    break
            continue
        if stack[-1].tag == "head" and tag not in HEAD:
            stack.pop()
        if stack[-1].tag == "p":
            stack.pop()
        if tag in ENDS:
            ended, held = ENDS[tag]
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag in held:
                    break
                if stack[k].tag in ended:
                    del stack[k:]
                    break
        label, words = _named(tag, found["rest"])
        above = stack[-1]
        key = xxhash.xxh3_64_intdigest(f"{above.key}/{label}") >> 1
        own = kinds.get(key)
        if own is None:
            inside = above.main or any(s.main for s in stack)
            aside = above.aside or tag in ASIDE_TAGS or (tag == "header" and not inside)
            aside = aside or (tag not in ("html", "body", *MAIN_TAGS) and bool(words & ASIDE_WORDS))
            own = kinds[key] = Element(key, above, tag, aside, tag in MAIN_TAGS, len(kinds))
        own.count += 1
        if tag in RAW:
            close = re.compile(f"</{tag}", re.I).search(page, at)
            at = close.start() if close else len(page)
            last = max(last, at)
        if tag not in VOID:
            stack.append(own)
    end_block()
    return list(kinds.values()), blocks


def text_token(element: Element, text: str) -> int:
    return xxhash.xxh3_64_intdigest(f"{element.key}:{text}") >> 1


def _token_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for host, page, text in zip(batch["host"], batch["page"], batch["html"]):
            kinds, blocks = read_page(text or "")
            whole = max(1, kinds[0].chars)
            rows += [(host, page, k.key, k.count, k.place, k.chars / whole) for k in kinds]
            texts: dict[int, int] = {}
            for element, block, _ in blocks:
                token = text_token(element, block)
                texts[token] = texts.get(token, 0) + 1
            rows += [(host, page, token, n, -1, 0.0) for token, n in texts.items()]
        yield pd.DataFrame(rows, columns=["host", "page", "token", "count", "place", "share"])


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, template) from ``pages`` (host, page, html): the classes of tokens that recur on a host, as JSON.

    A template holds tokens of at least a tenth of its host's pages, so its size is bounded by that of a page.
    """
    rows = pages.where("host IS NOT NULL").mapInPandas(
        _token_rows, "host string, page long, token long, count int, place int, share double"
    )
    mark = F.xxhash64("page", "count")
    found = rows.groupBy("host", "token").agg(
        F.count(F.lit(1)).alias("pages"), F.sum(F.shiftright(mark, 32)).alias("high"),
        F.sum(mark.bitwiseAND(F.lit((1 << 32) - 1))).alias("low"), F.max("count").alias("most"),
        F.avg("place").alias("place"), F.avg("share").alias("share"),
    )
    found = written(found.where(f"pages > 1 OR token = {PAGE}"))
    hosts = found.where(f"token = {PAGE}").select("host", F.col("pages").alias("all"))
    tokens = found.join(hosts, "host").where("pages * 10 >= all")
    one = F.struct("place", "token", F.round("share", 4).alias("share"))
    classes = tokens.groupBy("host", "all", "pages", "high", "low").agg(
        F.max("most").alias("most"), F.sort_array(F.collect_list(one)).alias("tokens")
    )
    each = F.struct("all", "pages", "most", "tokens")
    return classes.groupBy("host").agg(F.to_json(F.sort_array(F.collect_list(each))).alias("template"))


@lru_cache(maxsize=256)
def _classes(template: str) -> list[tuple[bool, list[int], dict[int, float], set[int]]]:
    """Of each class: whether it occurs once on every page, its elements in order, their shares, its texts."""
    out = []
    for c in json.loads(template):
        elements = [t for t in c["tokens"] if t["place"] >= 0]
        everywhere = c["pages"] == c["all"] >= LEAST_PAGES and c["most"] == 1
        texts = {t["token"] for t in c["tokens"] if t["place"] < 0}
        out.append((everywhere, [t["token"] for t in elements], {t["token"]: t["share"] for t in elements}, texts))
    return out


def main_text(page: str | None, template: str | None) -> str:
    """The main text of ``page``, one line a block; without a template the page's own proportions decide."""
    if not page:
        return ""
    kinds, blocks = read_page(page)
    own = {k.key: k for k in kinds}
    whole = max(1, kinds[0].chars)
    shares, constant = {k.key: k.chars / whole for k in kinds}, set()
    for everywhere, order, held, texts in _classes(template) if template else []:
        places = [own[t].place if t in own else -1 for t in order]
        if -1 not in places and places == sorted(places):
            shares.update(held)
            constant |= texts if everywhere else set()

    body = kinds[0]
    for kind in kinds:
        if kind.count != 1 or kind.aside or kind.tag not in CONTAINERS:
            continue
        above = kind
        while above is not None and above is not body:
            above = above.parent
        least = 0.3 if kind.main else 0.9
        if above is body and shares[kind.key] >= least * shares[body.key]:
            body = kind

    kept = []
    for element, text, linked in blocks:
        at = element
        while at is not None and at is not body:
            at = at.parent
        if at is body:
            kept.append((text, text_token(element, text) in constant))
    left = [text for text, same in kept if not same]
    if 2 * sum(map(len, left)) < sum(len(text) for text, _ in kept):
        left = [text for text, _ in kept]  # a host that shows one text on every page
    return "\n".join(left)


def extract_main_text(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """``pages`` without their HTML, with ``text`` (string) and ``n_chars`` (long, its code points).

    Every row gives one row.  A NULL or empty page has the text ''.  Character references are decoded, white space within a
    block becomes one space, and blocks are joined by line feeds.  Pages without a host in ``url`` are read on their own.
    Repeated rows get the same text.  Columns of ``pages`` named like a result are replaced.
    """
    host = F.lower(F.regexp_extract(F.col(url), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    host = F.when(host != "", host)
    templates = written(host_templates(pages.select(host.alias("host"), F.xxhash64(url, page).alias("page"), F.col(page).alias("html"))))

    @F.pandas_udf("string")
    def texts(page: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, t) for p, t in zip(page, template)], dtype=object)

    rows = pages.select(carry(pages, "_row", (page, "text", "n_chars")), host.alias("host"), F.col(page).alias("_html"))
    read = rows.join(templates, "host", "left").withColumn("text", texts("_html", "template"))
    return uncarry(read, "_row", "text", F.char_length("text").cast("long").alias("n_chars"))
