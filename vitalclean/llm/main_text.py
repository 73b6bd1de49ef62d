"""Main text of web pages, found by what the pages of a host have in common.

The pages of a host share a template.  Every page scores its containers by
the text they hold outside links and votes for the best one, named by the tags
and classes that lead to it, with numbers generalised.  The votes are counted
per host, and each page's text is then taken from the container that won.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalclean.llm.common import read_table
from vitalclean.llm.url_filter import host_and_path
from vitalclean.workspace import attach

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*>|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+|[^<>]*)>""", re.S
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[a-z]+")

RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
CONTAINERS = {"article", "body", "center", "div", "main", "section", "table", "td"}
# Elements that don't hold the article, by tag and by the words of their class, id or role.
ASIDE_TAGS = {"aside", "button", "dialog", "footer", "form", "head", "menu", "nav", "select"}
ASIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disqus", "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "popup", "promo", "related", "replies", "share", "sharing", "sidebar", "social", "sponsored", "subscribe", "widget",
}
# Elements whose names say nothing about being an aside, unless they call an article a comment.
NEVER_ASIDE = {"article", "body", "html", "main"}
# Reader comments can be longer than the article, so a name that starts or ends with one of these is enough,
# but for names that describe the layout, as in "has-comments".
COMMENT_WORDS = {"comment", "comments", "disqus", "replies"}
COMMENT_PARTS = COMMENT_WORDS | {"body", "content", "item", "reply", "text", "thread"}
LAYOUT_WORDS = {"closed", "has", "hide", "is", "no", "not", "off", "open", "show", "with", "without"}
# Elements that end an open one of their kind when they start, and those that a search for it doesn't leave.
ENDED_BY = {
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody"}, {"table"}), "tfoot": ({"thead", "tbody"}, {"table"}),
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
}


def names_aside(tag: str, named: str) -> bool | None:
    """Whether an element's class, id and role name an aside; null if only a part of a name does, as in ``no-sidebar``."""
    names = [words for name in named.split() if (words := WORD.findall(name))]
    if tag == "article":
        return any(words[0] in COMMENT_WORDS and COMMENT_PARTS.issuperset(words) for words in names)
    if tag in NEVER_ASIDE or all(ASIDE_WORDS.isdisjoint(words) for words in names):
        return False
    if any(ASIDE_WORDS.issuperset(words) for words in names):
        return True
    return any(not COMMENT_WORDS.isdisjoint((w[0], w[-1])) and LAYOUT_WORDS.isdisjoint(w) for w in names) or None


class Page:
    """The text blocks of a page outside its asides, and the tree of containers that hold them.

    ``blocks`` are (container, text, characters in links) in page order.
    Containers are numbered, parents first; those with the same parent, tag
    and names are one.  An element that only a part of a name calls an aside
    is one if it holds less than a third of the page's text outside links.
    """

    def __init__(self, html: str):
        self.parents, self.names = [0], [""]
        self.numbers: dict[tuple[int, str], int] = {}
        # For each element in doubt, from 1, the one around it.
        self.doubts = [0]
        found = list(self._read(html))
        held = [0] * len(self.doubts)
        for _, text, linked, doubt in found:
            held[doubt] += max(len(text) - linked, 0)
        for i in range(len(held) - 1, 0, -1):
            held[self.doubts[i]] += held[i]
        kept = [True] * len(held)
        for i in range(1, len(held)):
            kept[i] = kept[self.doubts[i]] and 3 * held[i] >= held[0]
        self.blocks = [b[:3] for b in found if kept[b[3]]]

    def container(self, parent: int, name: str) -> int:
        number = self.numbers.setdefault((parent, name), len(self.names))
        if number == len(self.names):
            self.parents.append(parent)
            self.names.append(name)
        return number

    def tag(self, container: int) -> str:
        return self.names[container].partition(".")[0]

    def around(self, container: int) -> Iterator[int]:
        """The containers around one, from the nearest."""
        while container := self.parents[container]:
            yield container

    def path(self, container: int) -> str:
        return "/".join([self.names[c] for c in (container, *self.around(container))][::-1]) if container else ""

    def find(self, path: str) -> int:
        """The container with this path, 0 if there is none."""
        at = 0
        for name in path.split("/"):
            at = self.numbers.get((at, name), -1)
        return max(at, 0)

    def text(self, container: int) -> str:
        """The text inside a container, a line for each block; of the whole page for 0."""
        inside = [container == 0] * len(self.names)
        for i in range(1, len(inside)):
            inside[i] = i == container or inside[self.parents[i]]
        return "\n".join(text for at, text, _ in self.blocks if inside[at])

    def _read(self, html: str) -> Iterator[tuple[int, str, int, int]]:
        """All blocks outside sure asides: container, text, characters in links, innermost element in doubt."""
        at_container = aside = doubt = linked = 0
        parts: list[str] = []
        stack: list[tuple[str, bool, bool, int, int]] = []  # tag, aside, container; container and doubt around it
        opened: Counter[str] = Counter()

        def close(count: int) -> None:
            nonlocal aside, at_container, doubt
            for _ in range(count):
                tag, was_aside, _, at_container, doubt = stack.pop()
                aside -= was_aside
                opened[tag] -= 1

        def up_to(tags: set[str], within: set[str] = frozenset()) -> int:
            """How many elements end if the nearest open one of ``tags`` does."""
            if not any(opened[t] for t in tags):
                return 0
            for i, s in enumerate(reversed(stack), 1):
                if s[0] in tags:
                    return i
                if s[0] in within:
                    return 0
            return 0

        def block() -> tuple[int, str, int, int] | None:
            nonlocal linked
            text = " ".join("".join(parts).split())
            found = (at_container, text, linked, doubt) if text else None
            parts.clear()
            linked = 0
            return found

        at = raw_to = 0
        for m in TAG.finditer(html):
            if m.start() < raw_to:
                continue
            if not aside and m.start() > at:
                piece = unescape(html[at : m.start()])
                parts.append(piece)
                if any(s[0] == "a" for s in stack[-4:]):
                    linked += len(piece)
            at = m.end()
            if not m[2]:
                continue
            tag, ends = m[2].lower(), bool(m[1])
            if tag == "br":
                parts.append(" ")
                continue
            if tag not in INLINE and not aside and (found := block()):
                yield found
            if ends:
                up = up_to({tag})
                if up and not (tag in INLINE and any(s[2] for s in stack[-up:])):
                    close(up)
            elif tag in RAW:
                at = raw_to = raw_end(html, tag, at)
            elif tag not in VOID and not m[3].endswith("/"):
                if tag not in INLINE and any(s[0] == "p" for s in stack[-4:]):
                    close(up_to({"p"}))
                if tag in ENDED_BY:
                    close(up_to(*ENDED_BY[tag]))
                named = " ".join(filter(None, (x for n in NAMED.findall(m[3]) for x in n))).lower() if m[3] else ""
                by_name = names_aside(tag, named) if named else False
                beside = by_name is True or tag in ASIDE_TAGS or tag == "header" and not (opened["article"] or opened["main"])
                stack.append((tag, beside, tag in CONTAINERS, at_container, doubt))
                opened[tag] += 1
                aside += beside
                if by_name is None:
                    self.doubts.append(doubt)
                    doubt = len(self.doubts) - 1
                if tag in CONTAINERS:
                    name = tag + (f".{re.sub('[0-9/]+', '#', '.'.join(named.split()))}" if named else "")
                    at_container = self.container(at_container, name)
        if not aside:
            parts.append(unescape(html[at:]))
            if found := block():
                yield found


def raw_end(html: str, tag: str, at: int) -> int:
    """Where the end tag of an element with raw text starts."""
    m = re.compile(rf"</{tag}", re.I).search(html, at)
    return m.start() if m else len(html)


def best_container(page: Page) -> int:
    """The container with the most text outside links, half of which counts for the one around it, or what it is part of.

    Containers in an ``article`` or ``main`` come first if these hold a
    quarter of the text.  The outermost of them around the best container is
    taken, so that titles and texts beside its sections count; where there is
    none, the nearest container within the body that has text of its own, or
    else the best one itself.
    """
    article = [False] * len(page.names)
    for i in range(1, len(article)):
        article[i] = article[page.parents[i]] or page.tag(i) in ("article", "main")
    weights = [(at, max(len(text) - 2 * linked, 0)) for at, text, linked in page.blocks]
    within = 4 * sum(w for at, w in weights if article[at]) >= sum(w for _, w in weights) > 0
    scores: defaultdict[int, int] = defaultdict(int)
    for at, weight in weights:
        if weight and (article[at] or not within):
            scores[at] += 2 * weight
            scores[page.parents[at]] += weight
    best = max(((s, -c) for c, s in scores.items()), default=(0, 0))[1] * -1
    around = [best, *page.around(best)]
    if articles := [c for c in around if page.tag(c) in ("article", "main")]:
        return articles[-1]
    with_text = {at for at, weight in weights if weight}
    return next((c for c in around[1:] if page.tag(c) != "body" and c in with_text), best)


def main_text(html: str | None, container: str | None) -> str:
    """The text inside ``container``, a line per block, or inside the page's own best one if that has none."""
    page = Page(html or "")
    found = page.find(container) if container else 0
    return found and page.text(found) or page.text(best_container(page))


def host_containers(pages: DataFrame) -> DataFrame:
    """``host`` and ``container``, the path that most of the host's pages vote for, from ``host`` and ``html``."""

    @F.pandas_udf("string")
    def vote(pages: pd.Series) -> pd.Series:
        return pages.map(lambda html: (page := Page(html or "")).path(best_container(page)))

    votes = pages.select("host", vote("html").alias("container")).groupBy("host", "container")
    votes = votes.agg(F.count(F.lit(1)).alias("n")).where("container <> ''")
    rank = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("n"), "container"))
    return votes.withColumn("rank", rank).where("rank = 1").select("host", "container")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of each page (``page_id``, ``url``, ``html``).

    White space within a block becomes one space, and blocks are joined by
    line feeds.  A page without text, also a null one, has an empty text.
    Pages without a host vote among themselves.
    """

    @F.pandas_udf("string")
    def extract(pages: pd.Series, containers: pd.Series) -> pd.Series:
        return pd.Series([main_text(html, c) for html, c in zip(pages, containers)], dtype=object)

    hosted = pages.select("page_id", "url", "html", host_and_path(F.col("url"))[0].alias("host"))
    found = attach(hosted, host_containers(hosted), ["host"])
    found = found.select("page_id", "url", extract("html", "container").alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, tables, "pages"))
