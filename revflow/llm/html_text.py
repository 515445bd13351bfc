"""Extract the main text of web pages by the distribution of their text over lines.

The page is laid out as lines, one per block element, and markup is stripped.
Where a page marks its article, every line in it is kept except page furniture
(menus, banners, forms, comments).

On other pages the text lengths of a few neighbouring lines are summed.  Running
text makes these sums surge, and they dive to nothing where it ends; everything
from the first surge to the last dive is kept.  Furniture counts as empty, so it
never joins a surge.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revflow.sources.raw import table_path

# Lines whose text lengths are summed.
LINES = 3
# A surge needs this share of the page's fullest window.
SURGE = 0.2

# Elements that stand on lines of their own.
BLOCKS = set(
    "address article aside blockquote body br button caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hr html iframe legend li main menu nav ol option p pre section "
    "select summary table tbody td tfoot th thead title tr ul".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold article text.
FURNITURE = set(
    "aside button canvas dialog fieldset footer form head iframe menu nav noscript object option script select style "
    "svg template textarea".split()
)
# Elements whose content is not markup.
RAW = set("script style textarea title".split())
# Words of class, id and role values that mark page furniture.
FURNITURE_WORDS = set(
    "ad ads adbox advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent "
    "contentinfo cookie cookies discussion disqus footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice notices notification pagination popup promo promoted promotion related replies reply respond search share sharing "
    "sidebar signup skip social sponsor sponsored subscribe teaser toolbar widget".split()
)
# Those of them that also occur in the names of articles' sections, as in "market-share", and the words
# they go with where they mean furniture.
WEAK_WORDS = set("alert notice notices promotion related reply replies respond search share skip social".split())
FILLER_WORDS = set(
    "area bar block bottom box button buttons container content icons inner items links list page post posts section site top wrapper".split()
)
ARTICLE = {"article", "main"}
# Elements within a paragraph, although they stand on lines of their own.
IN_PARAGRAPH = set("br button label option select".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())

_tag = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)", re.S
)
_marks = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_id = re.compile(r"(?:^|\s)id\s*=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_hidden = re.compile(r"(?:^|\s)hidden(?:[\s=/]|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
_words = re.compile(r"[a-z]+|[A-Z][a-z]*")


def _is_furniture(name: str, attributes: str, in_article: bool = False) -> bool:
    """In an article a header is its heading, and a heading's id repeats its words, whatever they are."""
    if name in FURNITURE:
        return True
    if not attributes or name in ("html", "body", *ARTICLE) and "comment" not in attributes:
        return False
    if in_article and name in HEADINGS:
        attributes = _id.sub("", attributes)
    if _hidden.search(attributes):
        return True
    known = FURNITURE_WORDS - {"header"} if in_article else FURNITURE_WORDS
    for value in _marks.finditer(attributes):
        for mark in (value[1] or value[2] or value[3] or "").split():
            words = {w.lower() for w in _words.findall(mark)}
            if words & known - WEAK_WORDS or words & known and words <= known | FILLER_WORDS:
                return True
    return False


def page_lines(page: str) -> list[tuple[str, bool, int]]:
    """The page's text by line, with whether the line may hold article text and
    which marked article it is in; 0 throughout if the page marks none.

    Furniture that wraps an article is no furniture, and a page header inside
    an article is its heading.
    """
    lines: list[list] = []  # text parts, element
    elements: list[tuple[int, str, bool, str]] = [(-1, "", False, "")]  # parent, name, is furniture outside an article, attributes
    wraps: set[int] = set()  # elements around an article
    inside = 0
    text: list[str] = []

    def end_line() -> None:
        nonlocal text
        if text:
            lines.append(["".join(text), inside])
        text = []

    at, size = 0, len(page)
    while at < size:
        m = _tag.search(page, at)
        text.append(page[at : m.start() if m else size])
        if not m:
            break
        at = m.end()
        name = (m[2] or "").lower()
        if not name:
            continue
        if name in BLOCKS or name in FURNITURE:
            end_line()
            if not m[1] and name not in IN_PARAGRAPH:  # ends a paragraph that is still open
                up = inside
                while up and elements[up][1] not in BLOCKS:
                    up = elements[up][0]
                if elements[up][1] == "p":
                    inside = elements[up][0]
        if m[1]:
            up = inside
            while up and elements[up][1] != name:
                up = elements[up][0]
            if up:
                inside = elements[up][0]
        elif name not in VOID:
            elements.append((inside, name, _is_furniture(name, m[3]), m[3]))
            inside = len(elements) - 1
            if name in ARTICLE and not elements[inside][2]:
                up = elements[inside][0]
                while up and up not in wraps:
                    wraps.add(up)
                    up = elements[up][0]
            if name in RAW:
                close = re.compile(f"</{name}", re.I).search(page, at)
                text.append(page[at : close.start()] if close else page[at:])
                at = close.start() if close else size
    end_line()

    # From the page inwards: is an element furniture, is it in an article?
    state = [(False, 0)]
    for k, (up, name, furniture, attributes) in enumerate(elements[1:], 1):
        bad, article = state[up]
        furniture = furniture and (not article or _is_furniture(name, attributes, in_article=True))
        heads = name == "header" and not article
        opens = k if name in ARTICLE and not (bad or furniture) else 0
        state.append((bad or (furniture or heads) and k not in wraps, article or opens))
    marked = any(article and not bad for bad, article in state)
    return [(" ".join(html.unescape(t).split()), not state[e][0] and (state[e][1] > 0 or not marked), state[e][1]) for t, e in lines]


def main_text(page: str | None) -> str:
    """The text between surges and dives of the page's text, its blocks joined by a space; empty if there is none.

    On a page that marks articles, the text around them is left out, and a surge
    anywhere in an article takes in all of it, however short its other lines are.
    """
    kept, lengths, last = [], [], 0
    for text, usable, article in page_lines(page or ""):
        # Furniture parts the text around it, unless that is one article; so does the end of an article.
        if article != last or text and not usable and not article:
            kept += [""] * LINES
            lengths += [0] * LINES
        last = article
        if text and usable:
            kept.append(text)
            lengths.append(len(text))
    if not any(lengths):
        return ""
    sums = [sum(lengths[i : i + LINES]) for i in range(len(lengths))]
    least = SURGE * max(sums)
    out, between, region, surged = [], [], [], False
    for i in range(len(lengths) + 1):
        if i == len(lengths) or sums[i] == 0:  # a dive
            between += region if surged or out else []  # short text between surges belongs to the article
            if surged:
                out += between
                between = []
            region, surged = [], False
        else:
            region += [kept[i]] if kept[i] else []
            surged = surged or sums[i] >= least
    return " ".join(out)


def extract_text(pages: DataFrame, html_col: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with their main text in column ``name`` instead of the markup.

    Null and empty pages, and pages of furniture alone, give an empty text.  An
    earlier column ``name`` is replaced.
    """
    main = F.pandas_udf(lambda pages: pages.map(main_text), "string")
    rest = [c for c in pages.columns if c not in (html_col, name)]
    return pages.select(*rest, main(F.col(html_col)).alias(name))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(table_path(root, "pages")).select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
