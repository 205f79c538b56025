"""Main text of web pages by the maximum-scoring run of words and tags.

A page is read as one sequence of words and tags.  Words score positive, by how
much of the text in their surroundings is article text on labelled pages; tags
score negative, by how often they stand outside it.  One linear scan finds the
run with the highest sum, the article.  Parts inside that run whose surroundings
are never article text, such as an advert between two paragraphs, score zero and
are left out.

Labelled pages are those that mark their own ``<article>`` or ``<main>``; the
learned weights then hold for pages without such marks.  Surroundings are the
sectioning elements and the class and id names that are open around a word.
Names that say what they are (a menu, a footer, reader comments) count as
outside the article unless labelled pages show otherwise.  What holds the article
itself is never outside it, whatever its name: a body of class ``has-sidebar``, or
a form around the whole page.  On a page without marks, that is what holds nearly
all of its words.

Character references are decoded, white space becomes single spaces, and blocks
follow each other in page order.  A null page, or one without article text,
gives the empty text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atelier.llm.samples import hashed_sample

#: Labelled pages that the weights are learned from.
TRAINING_PAGES = 2000
#: Share of article text in its surroundings under which a word is left out.
OUTSIDE = 0.1
#: Share of a page's words in what holds its article, if the page doesn't mark it.
HOLDS = 0.8
#: Score of a word in article surroundings, against tags that cost up to 1.
WORD = 5.0
#: Least cost of a tag, and the cost of one that labelled pages don't show.
TAG_COST, UNKNOWN_TAG = 0.01, 0.1

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|iframe)(?=[\s/>])[^>]*+>.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[/!?a-z][^>]*+>",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*+=\s*+(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
NAMING = {"class", "id", "role"}

ARTICLE = {"article", "main"}
SECTIONS = ARTICLE | {"nav", "header", "footer", "aside", "form", "section", "menu", "dialog", "button"}
BOILERPLATE = {"nav", "footer", "aside", "form", "menu", "dialog", "button"}
#: Elements that hold no article; a form can hold the whole page.
NEVER_AROUND = BOILERPLATE - {"form"}
#: Elements that run on within a line; every other tag parts two blocks.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text a reader doesn't see as text.
HIDDEN = set("noscript template svg select object".split())
#: Blocks end a paragraph that is still open, and a drawing or a choice that was never closed.
BLOCKS = set(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
#: Open elements that an opening tag ends, unless they stand outside the innermost list or table.
ENDS = {
    **dict.fromkeys(BLOCKS, {"p", "svg", "select"}), "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"},
    "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"},
}
NESTS = {"ul", "ol", "menu", "dl", "table"}
#: Class, id and role names of what surrounds an article.
OUTSIDE_NAME = re.compile(
    r"(?:^|[-_ ])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|nav\w*|menu|breadcrumbs?"
    r"|sidebar|widget|footer|masthead|comments?|replies|respond|related|share|sharing|social|newsletter|subscribe|login|search)(?:$|[-_ ])",
    re.IGNORECASE,
)


@dataclass
class PageWeights:
    """Share of article text by surroundings, and the cost of each tag."""

    surroundings: dict[str, float] = field(default_factory=dict)
    tags: dict[str, float] = field(default_factory=dict)

    def share(self, name: str) -> float:
        """How much of the text inside surroundings of this name is article text."""
        if (known := self.surroundings.get(name)) is not None:
            return known
        return 0.0 if name in BOILERPLATE or name[0] == "." and OUTSIDE_NAME.search(name[1:]) else 1.0

    def least_share(self, around: tuple[str, ...], holding: tuple[str, ...]) -> float:
        """Least share among the open names, without those that hold the article, which say nothing about its words."""
        held = sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(around, holding)))
        return min((self.share(name) for i, name in enumerate(around) if i >= held or name in NEVER_AROUND), default=1.0)


def surroundings(name: str, rest: str) -> list[str]:
    """Names that an opening tag gives to what it holds: a sectioning element's own, and each class, id or role."""
    found = [name] if name in SECTIONS else []
    if "=" in rest:
        found += ["." + n.lower() for attribute, *value in ATTRIBUTE.findall(rest) if attribute.lower() in NAMING for n in "".join(value).split()]
    return found


class OpenElements:
    """The elements open at a place of the page, and the names they give to what they hold."""

    def __init__(self):
        self.stack: list[tuple[str, tuple[str, ...]]] = []
        self.around: tuple[str, ...] = ()
        self.count: Counter[str] = Counter()

    def close(self, names: set[str], within: set[str] = frozenset()) -> None:
        """End the innermost element of these names, with all left open inside it, unless one of ``within`` lies between."""
        if not any(self.count[n] for n in names):
            return
        for i in range(len(self.stack) - 1, -1, -1):
            name, around = self.stack[i]
            if name in names:
                self.count.subtract(n for n, _ in self.stack[i:])
                self.around = around
                del self.stack[i:]
                return
            if name in within:
                return

    def open(self, name: str, rest: str) -> None:
        self.stack.append((name, self.around))
        self.count[name] += 1
        if names := surroundings(name, rest):
            self.around = (*self.around, *names)

    @property
    def hidden(self) -> bool:
        return any(self.count[n] > 0 for n in HIDDEN)


def events(html: str):
    """``(tag, text, open names)`` in page order; a tag has no text, a text has no tag.

    Tags that may be left out are closed as browsers do.  What hidden elements hold is skipped.
    """
    open_elements, at = OpenElements(), 0
    for token in TOKEN.finditer(html):
        if token.start() > at and not open_elements.hidden:
            yield "", html[at : token.start()], open_elements.around
        at = token.end()
        if token["name"] is None:
            continue
        name, rest = token["name"].lower(), token["rest"]
        if token["close"]:
            if not open_elements.hidden:
                yield "/" + name, "", open_elements.around
            open_elements.close({name})
            continue
        if name in ENDS:
            open_elements.close(ENDS[name], NESTS)
        if not open_elements.hidden:
            yield name, "", open_elements.around
        if name not in VOID and not (name == "svg" and rest.endswith("/")) and (name not in INLINE or "=" in rest and surroundings(name, rest)):
            open_elements.open(name, rest)
    if at < len(html) and not open_elements.hidden:
        yield "", html[at:], open_elements.around


def names_around_article(page: list[tuple[str, str, tuple[str, ...]]]) -> tuple[str, ...]:
    """Names open where the article begins, with its own: the longest one marked, or else what holds nearly all words."""
    marks: list[tuple[int, tuple[str, ...]]] = []
    words: Counter[tuple[str, ...]] = Counter()
    for i, (tag, text, around) in enumerate(page):
        marked = not ARTICLE.isdisjoint(around)
        if tag in ARTICLE and not marked:
            marks.append((0, page[i + 1][2] if i + 1 < len(page) else around))
        elif text:
            words[around] += (count := len(text.split()))
            if marked:
                marks[-1] = (marks[-1][0] + count, marks[-1][1])
    if marks:
        return max(marks, key=lambda mark: mark[0])[1]
    held: Counter[tuple[str, ...]] = Counter()
    for around, count in words.items():
        for depth in range(len(around) + 1):
            held[around[:depth]] += count
    return max((names for names, count in held.items() if count >= HOLDS * words.total()), key=len, default=())


def labelled_counts(html: str) -> list[tuple[str, str, int, int]]:
    """Words by surroundings, and tags, inside and outside the article that the page itself marks."""
    counts: dict[tuple[str, str], list[int]] = {}
    prior, page = PageWeights(), list(events(html))
    holding = names_around_article(page)
    for tag, text, around in page:
        inside = any(n in ARTICLE for n in around) and prior.least_share(around, holding) > 0
        for kind, name, amount in [("tag", tag.lstrip("/"), 1)] if tag else [("around", n, len(text.split())) for n in set(around)]:
            counts.setdefault((kind, name), [0, 0])[not inside] += amount
    return [(*key, *pair) for key, pair in counts.items()]


def learn_weights(pages: DataFrame, key: str = "page_id", html: str = "html", at_most: int = TRAINING_PAGES) -> PageWeights:
    """Weights from about ``at_most`` of the pages that mark their article."""

    @F.arrow_udf("array<struct<kind string, name string, inside bigint, outside bigint>>")
    def counted(texts: pa.Array) -> pa.Array:
        kind = pa.struct({"kind": pa.string(), "name": pa.string(), "inside": pa.int64(), "outside": pa.int64()})
        rows = [[dict(zip(("kind", "name", "inside", "outside"), c)) for c in labelled_counts(t.as_py() or "")] for t in texts]
        return pa.array(rows, pa.list_(kind))

    marked = hashed_sample(pages.where(F.lower(html).rlike("<(article|main)[ >]")), key, at_most)
    sums = marked.select(F.inline(counted(F.col(html)))).groupBy("kind", "name").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
    weights = PageWeights()
    for kind, name, inside, outside in sums.where("inside + outside >= 20").collect():
        if kind == "tag":
            weights.tags[name] = max(TAG_COST, outside / (inside + outside))
        else:
            weights.surroundings[name] = inside / (inside + outside)
    return weights


def best_run(scores: Iterable[float]) -> tuple[int, int]:
    """Start and end of the run with the highest sum, in one scan; empty if no score is positive."""
    best, total, start, span = 0.0, 0.0, 0, (0, 0)
    for i, score in enumerate(scores):
        total += score
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, span = total, (start, i + 1)
    return span


def main_text(html: str, weights: PageWeights) -> str:
    """The text of the best run of one page."""
    shares: dict[tuple[str, ...], float] = {(): 1.0}
    page = list(events(html))
    holding = names_around_article(page)

    def score(tag: str, text: str, around: tuple[str, ...]) -> float:
        if tag:
            return -weights.tags.get(tag.lstrip("/"), UNKNOWN_TAG)
        if (share := shares.get(around)) is None:
            share = shares[around] = weights.least_share(around, holding)
        return WORD * len(text.split()) * share * (share >= OUTSIDE)

    span = best_run(score(*event) for event in page)
    parts = []
    for tag, text, around in page[slice(*span)]:
        if tag:
            parts.append("" if tag.lstrip("/") in INLINE else " ")
        else:
            parts.append(unescape(text) if shares[around] >= OUTSIDE else " ")
    return " ".join("".join(parts).split())


def extract_text(html: Column, weights: PageWeights) -> Column:
    """Main text of each page."""

    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "", weights) for p in pages], pa.string())

    return extracted(html)
