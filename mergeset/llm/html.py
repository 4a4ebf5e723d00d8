"""Main text of web pages by tag-path ratios.

Blocks of text that share a root-to-leaf path of tags are judged together: by
their mean length and punctuation, smoothed over neighbouring blocks. Paths
above the page's spread point to the element that holds the article, and all
blocks of that element are returned, without those that tags or names set apart from it.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeset.llm.jobs import annotate, read_table
from mergeset.llm.text import Texts

MARKUP = re.compile(r"<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/<>]*)|[!?/](?=[^>]))", re.S)
#: What is left of a tag after its name; a quoted value may hold the sign that ends the tag.
TAG_REST = re.compile(r"""((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>""")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
WORDS = re.compile(r"[a-z]+")
PUNCTUATION = ".,;:!?。、，"

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content isn't markup, or isn't shown as text.
OPAQUE = set("script style textarea title noscript template iframe svg math object canvas select".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold an article.
EDGES = set("nav footer button menu head".split())
#: Elements that don't belong to an article, unless they are wrapped around the whole page.
ASIDE = set("aside form dialog".split())
#: Words in class, id or role that mark such elements too.
ASIDE_WORDS = set(
    "ad ads advert advertisement advertisements adverts banner breadcrumb breadcrumbs comment comments cookie cookies disclaimer "
    "footer masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo related respond share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget complementary contentinfo search".split()
)
ARTICLE = {"article", "main"}
#: A start tag that ends an open element of its own kind or of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Weights of a block and its neighbours in page order.
SMOOTHING = {-2: 0.06, -1: 0.24, 0: 0.4, 1: 0.24, 2: 0.06}
#: Without an <article>, the text is that of the smallest element with this share of what is on content paths.
NEARLY_ALL = 0.9


@dataclass(eq=False, slots=True)
class Element:
    number: int  # in page order, so parents come before their children
    tag: str
    parent: Element | None
    path: int  # the same for elements with the same tags from the root on
    depth: int
    home: Element | None  # the outermost <article> around it, or else the innermost <main>
    edge: bool  # in an element that never holds an article
    aside: bool  # set apart by its tag or names; :func:`settle_asides` passes it on to what is inside


def named_aside(attributes: str) -> bool:
    """Whether a class, id or role has one of ASIDE_WORDS."""
    named = " ".join("".join(found) for found in NAMES.findall(attributes)) if attributes else ""
    return not ASIDE_WORDS.isdisjoint(WORDS.findall(re.sub(r"([a-z])([A-Z])", r"\1 \2", named).lower()))


class Page:
    """A page's elements, and its text blocks in order, each with the block element around it.

    Takes time and memory in proportion to the page, however broken it is.
    """

    def __init__(self, html: str):
        self.elements = [Element(0, "", None, 0, 0, None, False, False)]
        self.blocks: list[tuple[Element, str]] = []
        self.here = self.elements[0]
        self.open_tags: Counter = Counter()
        self.paths: dict[tuple[int, str], int] = {}
        self.text: list[str] = []
        self.read(html)
        self.settle_asides()

    def end_block(self) -> None:
        words = " ".join(unescape("".join(self.text)).split())
        self.text.clear()
        if words:
            self.blocks.append((self.here, words))

    def leave(self) -> None:
        self.open_tags[self.here.tag] -= 1
        self.here = self.here.parent

    def enter(self, tag: str, aside: bool) -> None:
        around = self.here
        path = self.paths.setdefault((around.path, tag), len(self.paths) + 1)
        in_article = around.home is not None and around.home.tag == "article"
        edge = around.edge or tag in EDGES or tag == "header" and not around.home
        # an article inside another one is a comment on it or a hint at a related one
        aside = tag in ASIDE or (in_article if tag == "article" else aside and tag not in ("main", "body"))
        self.here = Element(len(self.elements), tag, around, path, around.depth + 1, around.home, edge, aside)
        if tag in ARTICLE and not in_article:
            self.here.home = self.here
        self.elements.append(self.here)
        self.open_tags[tag] += 1

    def read(self, html: str) -> None:
        at, size, quotes = 0, len(html), True
        while at < size:
            mark = MARKUP.search(html, at)
            if not mark:
                self.text.append(html[at:])
                break
            self.text.append(html[at : mark.start()])
            at = mark.end()
            if html.startswith("<!--", mark.start()):
                continue
            rest = TAG_REST.match(html, at) if quotes else None
            if not rest:
                quotes = False  # a value isn't closed, so from here on a tag ends at the next sign
                end = html.find(">", at)
                if end < 0:
                    break
            at, attributes = (rest.end(), rest.group(1)) if rest else (end + 1, html[at:end])
            closing, tag = mark.group(1), (mark.group(2) or "").lower()
            if not tag:
                continue
            if tag in OPAQUE and not closing:
                close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
                at = close.end() if close else size
                self.text.append(" ")
                continue
            if tag == "br":
                self.text.append(" ")
            aside = not closing and named_aside(attributes)
            if tag in INLINE and (self.here.tag != tag if closing else not aside):
                continue
            self.end_block()
            if tag in VOID:
                continue
            if closing:
                if self.open_tags[tag] > 0:
                    while self.here.tag != tag:
                        self.leave()
                    self.leave()
                continue
            if self.here.tag == "p" and tag not in INLINE:
                self.leave()
            if tag in ENDS and self.here.tag in ENDS[tag]:
                self.leave()
            self.enter(tag, aside)
        self.end_block()

    def sums(self, values: dict[int, int]) -> list[int]:
        """For each element, the values of it and all elements inside."""
        out = [values.get(element.number, 0) for element in self.elements]
        for element in reversed(self.elements[1:]):
            out[element.parent.number] += out[element.number]
        return out

    def lengths(self, blocks: list[tuple[Element, str]]) -> list[int]:
        own: dict[int, int] = defaultdict(int)
        for element, text in blocks:
            own[element.number] += len(text)
        return self.sums(own)

    def settle_asides(self) -> None:
        """Keep what is wrapped around the page's article, whatever its tag or names say.

        That is an element with most of the page's text and its first <main>, <article> or
        else <h1>; on a page without those, one with nearly all text.
        """
        inside = self.lengths(self.blocks)
        first = next((x for tags in (ARTICLE, {"h1"}) for x in self.elements if x.tag in tags and not x.edge), None)
        holds_first = self.sums({first.number: 1} if first else {})
        for element in self.elements[1:]:
            share = inside[element.number] / max(inside[0], 1)
            wraps = share >= 0.5 and holds_first[element.number] if first else share >= NEARLY_ALL
            element.aside = element.parent.aside or element.edge or element.aside and not wraps


def content_paths(found: list[tuple[Element, str]]) -> set[int]:
    """Paths whose blocks are long and punctuated for their page."""
    measures = defaultdict(list)
    for element, text in found:
        measures[element.path].append((len(text), sum(map(text.count, PUNCTUATION))))
    ratios = {path: [sum(column) / len(column) for column in zip(*values)] for path, values in measures.items()}
    fused = defaultdict(list)
    for i, (element, _) in enumerate(found):
        near = [(weight, ratios[found[i + k][0].path]) for k, weight in SMOOTHING.items() if 0 <= i + k < len(found)]
        whole = sum(weight for weight, _ in near)
        length, marks = (sum(weight * ratio[j] for weight, ratio in near) / whole for j in (0, 1))
        fused[element.path].append(length * (1 + marks))
    scores = {path: sum(values) / len(values) for path, values in fused.items()}
    of_blocks = [scores[element.path] for element, _ in found]
    mean = sum(of_blocks) / len(found)
    deviation = max(0.0, sum(score * score for score in of_blocks) / len(found) - mean * mean) ** 0.5 if len(scores) > 1 else 0.0
    limit = min(deviation, max(of_blocks))
    return {path for path, score in scores.items() if score >= limit}


def around_content(page: Page, found: list[tuple[Element, str]], paths: set[int]) -> Element:
    """The smallest element that holds nearly all text on ``paths``, however many elements share it."""
    inside = page.lengths(found)
    content = page.lengths([(element.parent or element, text) for element, text in found if element.path in paths])
    least = NEARLY_ALL * content[0]
    best = max((x for x in page.elements if content[x.number] >= least), key=lambda x: x.depth)
    while best.parent and inside[best.parent.number] <= 1.2 * inside[best.number] and (best.parent.tag not in ("", "html", "body") or content[best.parent.number] > content[best.number]):
        best = best.parent  # it adds little but a title or the rest of the content
    return best


def main_text(html: str) -> str:
    """The article's blocks in page order, with an empty line between them; empty if there is none."""
    page = Page(html)
    found = [(element, text) for element, text in page.blocks if not element.aside]
    if not found:
        return ""
    paths = content_paths(found)
    weight: dict[int, int] = defaultdict(int)
    for element, text in found:
        if element.path in paths:
            # the article around a block or, without one, the element around the block
            weight[(element.home or element.parent or element).number] += len(text)
    best = page.elements[max(weight, key=weight.__getitem__)]
    if best.tag not in ARTICLE:
        best = around_content(page, found, paths)
    chosen = {best.number}
    for element in page.elements[best.number + 1 :]:
        if element.parent.number in chosen:
            chosen.add(element.number)
    return "\n\n".join(text for element, text in found if element.number in chosen)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of each row of ``pages`` (page_id, url, html).

    A null page, or one without text, gives the empty text. Each row stands
    for itself, so repeated rows stay.
    """

    def extract(rows: pa.RecordBatch, texts: Texts) -> list:
        return [pa.array([main_text(html or "") for html in rows.column("html").to_pylist()], pa.string())]

    return annotate(pages, extract, "text string", ["page_id", "url"], "html").select("page_id", "url", "found.text")


def page_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
