"""Main text of web pages by line-block distribution.

Markup is stripped into one line per block element. Article text shows as a rise in the
summed line lengths over a sliding window, and the text around it as a fall.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitreo.llm.tasks import map_batches

# A tag may hold ">" inside quotes; "<" that opens no tag is text.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|([^<]+|<)""", re.S)
RAW = {"script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "object", "canvas", "math"}
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "head"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "ins", "kbd", "label", "mark", "meta", "q", "rp", "rt", "ruby", "s", "samp", "small", "span",
          "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Classes, ids and roles that name what is not part of the article: one of these words, with what may stand around it.
NAME = (r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|masthead|menu|nav|navbar|navigation|"
        r"newsletter|notices?|pagination|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|"
        r"widget|complementary|contentinfo|search)")
NAMES = re.compile(rf"(?:(?:site|page|main|top|bottom|left|right|primary|secondary|global|post|article|user)[-_]+)*{NAME}"
                   rf"(?:[-_]+(?:{NAME}|\d+|area|articles|bar|block|box|buttons?|container|content|form|icons|inner|items?|left|links?|"
                   r"list|media|posts|right|section|slot|stories|text|top|unit|wrap|wrapper))*", re.I)
DISCUSSION = re.compile(r"comment|disqus|replies", re.I)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
SPACE = re.compile(r"\s+")


@dataclass(eq=False)
class Element:
    """An element that holds an article or seems to stand aside, and how much text is in it, links apart."""

    tag: str
    is_article: bool
    is_aside: bool
    is_discussion: bool
    size: int = 0


def named_aside(attributes: str) -> bool:
    """Whether a whole class, id or role names something beside the article."""
    return any(NAMES.fullmatch(word) for name, *values in ATTRIBUTE.findall(attributes)
               if name.lower() in ("class", "id", "role") for word in "".join(values).split())


def blocks(page: str, surge: int = 120) -> list[tuple[str, bool, bool]]:
    """The page's lines in order: text, whether it stands in an article element, whether it stands aside.

    What seems to stand aside is part of the page after all if it holds the article, or if it is a form or an
    element with such a name and holds most of the text, as layout elements around the whole page do.
    Comments may be longer than the story, so they stay aside where other text is left. An article element with less than ``surge`` characters
    is a teaser, unless it holds most of the text.
    """
    lines, text, open_tags = [], [], []
    article, links, linked = 0, False, 0

    def end_line() -> None:
        nonlocal linked
        if line := SPACE.sub(" ", html.unescape("".join(text))).strip():
            around = [e for e in open_tags if e.is_article or e.is_aside]
            size = max(len(line) - linked, 0)
            for element in around:
                element.size += size
            lines.append((line, size, around))
        text.clear()
        linked = 0

    skip_to = 0
    for token in TOKEN.finditer(page):
        if token.start() < skip_to:
            continue
        closing, name, attributes, words = token.groups()
        if words:
            text.append(words)
            linked += len(words) if links else 0
        if not name:
            continue
        name = name.lower()
        if name == "a":
            links = not closing and "href" in attributes.lower()
        if name == "br":
            text.append(" ")
        if name in RAW:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, token.end())
                skip_to = end.end() if end else len(page)
            continue
        if name not in INLINE:
            end_line()
        if name in VOID:
            continue
        if closing:
            # An end tag also closes what was left open inside it; without a start tag it is ignored.
            if any(element.tag == name for element in open_tags):
                while open_tags:
                    if open_tags[-1].is_article or open_tags[-1].is_aside:
                        end_line()
                    element = open_tags.pop()
                    article -= element.is_article
                    if element.tag == name:
                        break
        elif not attributes.endswith("/"):
            is_article = name in ("article", "main")
            # The header of an article holds its title and belongs to it.
            is_aside = bool(name in ASIDE and not (name == "header" and article)
                            or name not in ("html", "body", "article", "main") and named_aside(attributes))
            if is_aside:
                end_line()
            open_tags.append(Element(name, is_article, is_aside, is_aside and bool(DISCUSSION.search(attributes))))
            article += is_article
    end_line()

    total = sum(size for _, size, _ in lines)
    outside = sum(size for _, size, around in lines if not any(e.is_aside for e in around))
    part_of_page = {e for _, _, around in lines for e in around
                    if e.is_aside and 2 * e.size > total and (e.tag == "form" or e.tag not in ASIDE)
                    and not (e.is_discussion and outside >= surge)}
    for _, _, around in lines:
        for place, element in enumerate(around):
            if element.is_article and element.size > max(outside, surge):
                part_of_page.update(around[:place])
    asides = [any(e.is_aside and e not in part_of_page for e in around) for _, _, around in lines]
    shown = sum(size for (_, size, _), aside in zip(lines, asides) if not aside)
    return [(line, any(e.is_article and (e.size >= surge or 2 * e.size >= shown) for e in around), aside)
            for (line, _, around), aside in zip(lines, asides)]


def main_text(page: str, window: int = 3, surge: int = 120) -> str:
    """The article of a page, one line per block.

    Lines aside weigh nothing. The text begins where the length of ``window`` lines surges to
    ``surge`` characters and ends where it dives to nothing again. Any line of an article or main
    element belongs to the text, and lines outside it do where they surge by themselves.
    """
    lines = blocks(page, surge)
    weights = np.array([0 if aside else len(line) for line, _, aside in lines])
    if not weights.any():
        return ""
    marked = np.array([inside for _, inside, _ in lines]) & (weights > 0)
    sums = np.convolve(np.where(marked, 0, weights), np.ones(window, int))[window - 1:]  # of each line and those after it
    high = np.flatnonzero(sums >= (surge if marked.any() else min(surge, sums.max())))
    kept = marked.copy()
    if len(high):
        kept[high[0]:high[-1] + window] = True
    first, last = np.flatnonzero(kept)[[0, -1]]
    return "\n".join(lines[i][0] for i in range(first, last + 1) if weights[i])


def page_texts(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """``(id_column, url, text, n_chars)``: the main text of every page, whole.

    A page that is NULL or empty, or has no article, has an empty text. Broken markup is read as far as it goes:
    unclosed elements end with the element around them. Repeated rows are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                   pa.array([len(t) for t in texts], pa.int64())], [id_column, "url", "text", "n_chars"])

    kind = pages.schema[id_column].dataType.simpleString()
    rows = pages.select(id_column, "url", F.coalesce(F.col(html_column), F.lit("")).alias("html"))
    return map_batches(rows, run, f"`{id_column}` {kind}, url string, text string, n_chars long")
