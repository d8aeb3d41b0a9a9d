"""Main text of web pages by scores in the element tree.

Each paragraph passes points for its length and commas to the element around it, half of
them to the one above, a third to the next and so on.  An element's points are discounted by the share of its text that
stands in links.  The best element is the article; siblings that score well, long
paragraphs beside it and its headings belong to it, and so do sections that are wrapped
like it.  Menus, forms, adverts, comments and
the like are cut out first, unless the article itself stands in what is marked as such.
"""

from __future__ import annotations

import html as references
import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

TAG = re.compile(r"""<(?:(!--)|(/?)([a-zA-Z][^\s/>]*)((?:=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+|[^>=]++)*+)>|[!?/][^>]*>)""")
NAMED = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""")
#: Elements whose content is not markup: it ends only at their own end tag.
RAW = frozenset("script style noscript template textarea title xmp iframe noembed noframes".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that leave the line they stand in whole.
SILENT = (VOID - {"br", "hr"}) | {"script", "style", "template", "noscript"}
DROPPED = frozenset("head nav footer aside form button select svg canvas object dialog menu".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words in a class, id or role that mark what is not the article.
MARKS = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies "
                  "consent disqus footer header masthead menu nav navbar navigation newsletter notice notices pager "
                  "pagination popup promo related respond share sharing sidebar social sponsor sponsored subscribe "
                  "toolbar widget modal contentinfo complementary search".split())
#: Those of them that mark talk about the article or a list of others.
ASIDE = frozenset("comment comments disqus related respond".split())
#: An element of these kinds ends an open one of the same kind.
REPEATED = {"li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"),
            "th": ("tr", "table"), "option": ("select",)}
SIBLING_SHARE, LONG_PARAGRAPH = 0.2, 80
#: Elements above a paragraph that it gives points to.
LEVELS = 100


class _Element:
    __slots__ = ("tag", "parent", "dropped", "marks", "points", "letters", "linked", "number")

    def __init__(self, tag: str, parent: "_Element | None", dropped: bool, marks: frozenset[str], number: int):
        self.tag, self.parent, self.dropped, self.marks, self.number = tag, parent, dropped, marks, number
        self.points, self.letters, self.linked = 0.0, 0, 0

    def above(self) -> Iterator["_Element"]:
        element: _Element | None = self
        while element is not None:
            yield element
            element = element.parent


def _is_dropped(tag: str, marks: frozenset[str], parent: _Element) -> bool:
    if parent.dropped or tag in DROPPED:
        return True
    if tag == "header":
        return not any(element.tag == "article" for element in parent.above())
    return bool(marks) and tag in INLINE


def _marks(tag: str, attributes: str) -> frozenset[str]:
    if tag in ("article", "main", "body", "html") or "=" not in attributes:
        return frozenset()
    found: set[str] = set()
    for name in " ".join(NAMED.findall(attributes)).lower().split():
        words = re.findall("[a-z]+", name)
        # "has-sidebar" and "comments-open" tell what else is on the page
        if words and words[0] not in ("has", "with", "no", "without") and words[-1] not in ("open", "closed"):
            found.update(words)
    return MARKS & found


def _add_upwards(elements: list[_Element], values: list[int]) -> None:
    """Add each element's value to all above it; an element comes after its parent."""
    for element in reversed(elements):
        if element.parent:
            values[element.parent.number] += values[element.number]


def _uncut(elements: list[_Element], blocks: list[tuple[_Element, str, int]]) -> list[tuple[_Element, str, int]]:
    """The blocks outside marked elements, but for those that the article stands in.

    A marked element stays if it holds most of the text of the page's article or main
    element, or of the whole page if there is none.  Links don't count, nor do comments and
    the like if there is other text.
    """
    if not any(element.marks for element in elements):
        return blocks
    marks, told, full, bare = [], [0] * len(elements), [0] * len(elements), 0
    for element in elements:
        marks.append(element.marks | marks[element.parent.number] if element.parent else element.marks)
    for around, words, linked in blocks:
        size, around_marks = len(words) - linked, marks[around.number]
        bare += size * (not around_marks)
        full[around.number] += size
        told[around.number] += size if ASIDE.isdisjoint(around_marks) else 0
    _add_upwards(elements, full)
    _add_upwards(elements, told)
    letters = told if told[0] else full
    core = max((element for element in elements if element.tag in ("article", "main") and letters[element.number]),
               key=lambda element: (element.tag == "article", letters[element.number]), default=elements[0])
    if marks[core.number] and letters[core.number] < bare:
        core = elements[0]
    around_core, cut = {element.number for element in core.above()}, []
    for element in elements:
        number = element.number
        stays = (not element.marks or number in around_core
                 or 2 * letters[number] > letters[core.number] and core in element.above())
        cut.append(not stays or element.parent is not None and cut[element.parent.number])
    return [block for block in blocks if not cut[block[0].number]]


def _blocks(page: str) -> tuple[list[_Element], list[tuple[_Element, str]]]:
    """Elements of a page in order, and its blocks of text with the element around each."""
    root = current = _Element("", None, False, frozenset(), 0)
    elements, blocks, text, links, linked = [root], [], [], 0, 0

    def end_block() -> None:
        nonlocal linked
        words = " ".join(references.unescape("".join(text)).split()) if text else ""
        if words:
            around = current
            while around.tag in INLINE:
                around = around.parent
            blocks.append((around, words, min(linked, len(words))))
        text.clear()
        linked = 0

    def add(part: str) -> None:
        nonlocal linked
        if part and not current.dropped:
            text.append(part)
            linked += len(part) * (links > 0)

    at = 0
    while match := TAG.search(page, at):
        add(page[at:match.start()])
        at = match.end()
        if match[1]:
            close = page.find("-->", at)
            at = len(page) if close < 0 else close + 3
            continue
        if not match[3]:
            continue
        tag, closing = match[3].lower(), bool(match[2])
        if tag not in INLINE and tag not in SILENT:
            end_block()
        if tag in RAW and not closing:
            close = re.compile(f"(?i)</{tag}\\b[^>]*>").search(page, at)
            at = close.end() if close else len(page)
        elif closing:
            if tag == "a":
                links = 0
            if any(element.tag == tag for element in current.above()):
                while current.tag != tag:
                    current = current.parent
                current = current.parent or root
        elif tag not in VOID:
            if tag == "a":
                links = 1
            elif tag not in INLINE:
                links = 0
                stops = REPEATED.get(tag, ())
                for element in current.above():
                    if element.tag == "p" or stops and element.tag == tag:
                        current = element.parent
                        break
                    if element.tag not in INLINE and (not stops or element.tag in stops):
                        break
            marks = _marks(tag, match[4])
            current = _Element(tag, current, _is_dropped(tag, marks, current), marks, len(elements))
            elements.append(current)
    add(page[at:])
    end_block()
    blocks = _uncut(elements, blocks)
    letters, in_links = [0] * len(elements), [0] * len(elements)
    for around, words, linked in blocks:
        letters[around.number] += len(words)
        in_links[around.number] += linked
    for values in (letters, in_links):
        _add_upwards(elements, values)
    for element in elements:
        element.letters, element.linked = letters[element.number], in_links[element.number]
    return elements, [(around, words) for around, words, _ in blocks]


def _sections(elements: list[_Element], best: _Element, scores: list[float], density: list[float]) -> set[int]:
    """Numbers of the sections of an article of which ``best`` is only one, each wrapped by itself.

    They are known by text at the same path of tags.  Within an article or main element any
    such text counts; elsewhere it must score well.
    """
    above = list(best.above())
    tags = [element.tag for element in above]
    depths = {element.number: depth for depth, element in enumerate(above)}
    region = next((depth for depth, tag in enumerate(tags) if tag in ("article", "main")), 0)
    meets, branches, depth_of = 0, set(), []
    for element in elements:
        number = element.number
        depth_of.append(depth_of[element.parent.number] + 1 if element.parent else 1)
        if depth_of[number] != len(tags):
            continue
        if element.tag != best.tag or element is best or element.parent is best.parent or not scores[number] or density[number] >= 0.25:
            continue
        path = list(element.above())
        if [other.tag for other in path] == tags:
            depth = next(depth for depth, other in enumerate(path) if other.number in depths)
            branches.add((depth, path[depth - 1].number))
            if depth <= region or scores[number] >= SIBLING_SHARE * scores[best.number]:
                meets = max(meets, depth)
    if not meets:
        return set()
    if tags[meets] in ("", "html", "body"):
        return {above[meets - 1].number} | {number for depth, number in branches if depth <= meets}
    return {element.number for element in elements if element.parent is above[meets] and density[element.number] < 0.25}


def main_text(page: str) -> str:
    """The article's blocks in page order, joined by blanks; empty if the page has none."""
    elements, blocks = _blocks(page)
    if not blocks:
        return ""
    for around, words in blocks:
        points = 1 + words.count(",") + min(len(words) / 100, 3)
        holder = around.parent if around.tag in ("p", "pre", "td", "blockquote", *HEADINGS) else around
        for level, element in enumerate(islice(holder.above(), LEVELS) if holder else ()):
            element.points += points / (level + 1)
    density = [element.linked / element.letters if element.letters else 0 for element in elements]
    scores = [element.points * (1 - density[element.number]) for element in elements]
    best = max(elements, key=lambda element: (scores[element.number], element.letters, -element.number))
    kept = {best.number} | _sections(elements, best, scores, density)
    for element in elements:
        if element.parent is best.parent and element is not best and element.parent is not None:
            number = element.number
            if (scores[number] >= SIBLING_SHARE * scores[best.number] or element.tag in HEADINGS
                    or element.tag == "p" and element.letters >= LONG_PARAGRAPH and density[number] < 0.25):
                kept.add(number)
    inside = []
    for element in elements:
        above = element.parent
        inside.append(element.number in kept or above is not None and inside[above.number])
    return " ".join(words for around, words in blocks if inside[around.number])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Page id, address, main text and its length for every page (page_id, url, html).

    A null or empty page, and one without an article, has an empty text.  Unclosed tags and
    pages that break off are read as far as they go.  Repeated rows stay repeated; an empty
    table gives an empty result; other columns are not read.  There is no shuffle.
    """
    source = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    schema = source.select("page_id", "url").schema.add("text", "string")
    return source.mapInArrow(extract, schema).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract_main_text(spark.read.parquet(f"{tables}/pages.parquet"))
