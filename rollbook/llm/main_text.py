"""Main text of web pages by composite text density.

The text density of an element is the number of characters for each tag in it,
lowered where much of the text stands in links.  Article text is dense; menus
and link lists are not.  The element whose children have the largest sum of
densities holds the article.  Parts of the article can lie outside it, such as
a second column or the headline.  They are found along the path from that
element to the page's body: the lowest density on the path is the threshold
that parts beside the path must reach.

Elements that announce themselves as menus, headers, footers, sidebars,
notices, adverts, forms or reader comments are taken out before densities are
computed, so their text neither counts nor appears.
"""

from __future__ import annotations

import re
from html import unescape
from math import e, log

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Elements that start a new line of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form frameset h1 h2 h3 h4 h5 h6 header hgroup hr li listing main menu nav ol p plaintext pre search section summary table
    tbody tfoot thead tr ul xmp""".split())
CELLS = frozenset(("td", "th"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6", "hgroup"))
# Elements without an end tag.
VOID = frozenset("area base basefont bgsound br col embed frame hr img input keygen link meta param source track wbr".split())
# Elements whose content is not markup.
RAW = {name: re.compile(rf"</{name}(?=[\s/>]|\Z)", re.I) for name in ("script", "style", "title", "textarea", "iframe", "noembed", "noframes", "xmp")}
# Elements that are never part of an article.
LEFT_OUT = frozenset("""aside audio button canvas datalist dialog fieldset footer iframe label map menu nav noembed noframes noscript object
    script search select style svg template textarea title video""".split())
# Words in the class, id or role of elements that are not part of an article.
NAMES_LEFT_OUT = frozenset("""ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs complementary consent
    contentinfo cookie cookies dialog footer gdpr masthead menu menubar modal nav navbar navigation newsletter notice notices notification overlay
    pager pagination popup promo promotion related share sharing sidebar social sponsor sponsored subscribe toolbar""".split())
COMMENTS = frozenset("comment comments commentlist replies respond".split())
# An end tag that authors leave away: the start tag, what it ends, and where to stop looking.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "td": ({"td", "th"}, {"table"}),
        "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}), "tbody": ({"tbody", "thead", "tfoot"}, {"table"}),
        "tfoot": ({"tbody", "thead", "tfoot"}, {"table"}), "a": ({"a"}, BLOCKS | CELLS)}
# A list of at least so many links and nothing else is a menu.
MENU_LINKS = 3

_MARKUP = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<end>/?)(?P<name>[A-Za-z][^\s/>]*+)(?P<attributes>(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""", re.S | re.X)
_NAMES = re.compile(r"""(?:^|[\s"'/])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Page:
    """The elements of a page in page order, so a parent always stands before its children.

    Text within inline elements belongs to the block around them.
    """

    def __init__(self, html: str):
        self.tag, self.parent, self.names = ["body"], [-1], [frozenset()]
        self.tags, self.link_tags = [0], [0]      # inline tags directly in the block, itself not counted
        self.chars, self.link_chars = [0], [0]
        self.texts: list[tuple[int, int, str]] = []  # (element, line, text)
        self.line = 0
        self._open, self._count = [0], {}
        self._read(html)

    def _read(self, html: str) -> None:
        at = 0
        while at < len(html):
            found = _MARKUP.search(html, at)
            if not found:
                self._text(html[at:])
                break
            self._text(html[at:found.start()])
            at = found.end()
            name = (found["name"] or "").lower()
            if not name or name in ("html", "head", "body"):
                continue
            if found["end"]:
                self._close(name)
                continue
            self._start(name, found["attributes"])
            if name in RAW:
                end = RAW[name].search(html, at)
                at = end.start() if end else len(html)

    def _text(self, text: str) -> None:
        if text:
            self.texts.append((self._open[-1], self.line, unescape(text) if "&" in text else text))

    def _start(self, name: str, attributes: str) -> None:
        block = name in BLOCKS
        if block and self._count.get("p"):
            self._end({"p"}, ())
        if name in ENDS:
            self._end(*ENDS[name])
        if block:
            self.line += 1
        elif name == "br" or name in CELLS:
            self.texts.append((self._open[-1], self.line, " "))
        words = frozenset()
        if attributes and name != "a":
            words = frozenset(w.lower() for m in _NAMES.finditer(attributes) for w in _WORD.findall("".join(filter(None, m.groups()))))
        self.tag.append(name)
        self.parent.append(self._open[-1])
        self.names.append(words)
        if name not in VOID:
            self._open.append(len(self.tag) - 1)
            self._count[name] = self._count.get(name, 0) + 1

    def _end(self, names: set, stops) -> None:
        """End the innermost open element of these names, unless one of ``stops`` lies in between."""
        if not any(map(self._count.get, names)):
            return
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self.tag[self._open[depth]]
            if tag in names:
                return self._leave(depth)
            if tag in stops:
                return

    def _close(self, name: str) -> None:
        if self._count.get(name):
            self._end({name}, () if name in BLOCKS or name in CELLS else BLOCKS | CELLS)

    def _leave(self, depth: int) -> None:
        for element in self._open[depth:]:
            self._count[self.tag[element]] -= 1
            self.line += self.tag[element] in BLOCKS
        del self._open[depth:]

    def left_out(self) -> list[bool]:
        """Whether each element is, or lies in, something that is no part of an article."""
        size = len(self.tag)
        holds = [t in ("article", "main", "h1") for t in self.tag]  # or contains one
        for i in range(size - 1, 0, -1):
            holds[self.parent[i]] |= holds[i]
        out, inside = [False] * size, [False] * size
        for i in range(1, size):
            tag, up, words = self.tag[i], self.parent[i], self.names[i]
            inside[i] = inside[up] or tag in ("article", "main")
            out[i] = (out[up] or tag in LEFT_OUT or not words.isdisjoint(COMMENTS)
                      or tag == "header" and not inside[i] or "header" in words and not inside[i] and tag in BLOCKS
                      or not holds[i] and (tag == "form" or not words.isdisjoint(NAMES_LEFT_OUT)))
        return out


def _density(chars: int, tags: int, link_chars: int, link_tags: int, body_share: float) -> float:
    """Characters for each tag, lowered the more of the text and tags belong to links."""
    if not chars:
        return 0.0
    tags, plain, linked = max(tags, 1), max(chars - link_chars, 1), max(link_chars, 1)
    base = log(chars / plain * linked + body_share * chars + e)
    return chars / tags * log(chars / linked * tags / max(link_tags, 1)) / log(base) if chars > link_chars else 0.0


def main_text(html: str | None) -> str:
    """The article of a page, one line for each block of text.

    Character references are decoded and white space within a block becomes one space.  A null or empty page, and one without
    an article, give an empty text.  Markup may be broken: tags left open end where their parent ends.
    """
    if not html:
        return ""
    page = Page(html)
    size, out = len(page.tag), page.left_out()
    # Each element's block, and whether it lies in a link.
    block, linked = list(range(size)), [False] * size
    chars, tags, link_chars, link_tags = ([0] * size for _ in range(4))
    own = [[0, 0, 0, 0] for _ in range(size)]  # the same four for what stands directly in a block
    for i in range(1, size):
        up = page.parent[i]
        if page.tag[i] not in BLOCKS and page.tag[i] not in CELLS:
            block[i] = block[up]
        linked[i] = linked[up] or page.tag[i] == "a"
        if not out[i] and block[i] != i:
            own[block[i]][1] += 1
            own[block[i]][3] += page.tag[i] == "a"
    for element, _, text in page.texts:
        if not out[element]:
            length = len(" ".join(text.split()))
            own[block[element]][0] += length
            own[block[element]][2] += length * linked[element]
    for i in range(size - 1, -1, -1):
        for total, number in zip((chars, tags, link_chars, link_tags), own[i]):
            total[i] += number
        if i and not out[i] and block[i] == i:
            up = block[page.parent[i]]
            chars[up] += chars[i]
            tags[up] += tags[i] + 1
            link_chars[up] += link_chars[i]
            link_tags[up] += link_tags[i]
    share = link_chars[0] / max(chars[0], 1)
    density, sums = [0.0] * size, [0.0] * size
    for i in range(size - 1, -1, -1):
        if not out[i] and block[i] == i:
            density[i] = _density(chars[i], tags[i], link_chars[i], link_tags[i], share)
            sums[i] += _density(*own[i], share)
            if i:
                sums[block[page.parent[i]]] += density[i]
    best = max(range(size), key=sums.__getitem__)
    path, at = {best}, best
    while at:
        at = block[page.parent[at]]
        path.add(at)
    threshold = min(density[i] for i in path)
    kept = [False] * size  # whole elements
    beside = [False] * size  # text that stands directly in an element of the path
    for i in range(size):
        up = page.parent[i]
        if out[i]:
            continue
        if i == best or i and kept[up]:
            kept[i] = not (page.tag[i] in ("ul", "ol", "div", "section", "table") and link_tags[i] >= MENU_LINKS and chars[i] <= link_chars[i])
        elif i in path:
            beside[i] = _density(*own[i], share) >= threshold
        elif block[i] == i and chars[i]:
            next_to_path = block[up] in path
            headline = i < best and (page.tag[i] == "h1" or next_to_path and page.tag[i] in HEADINGS)
            kept[i] = headline or next_to_path and density[i] >= threshold
    lines: dict[int, list[str]] = {}
    for element, line, text in page.texts:
        if kept[element] or beside[block[element]] and not out[element]:
            lines.setdefault(line, []).append(text)
    return "\n".join(filter(None, (" ".join("".join(parts).split()) for parts in lines.values())))


def with_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page's whole ``html``, and ``n_chars``, its code points.

    Every page keeps its row, repeated rows included; a null or empty page has an empty text.  Columns of ``pages`` called
    text or n_chars are replaced.  An empty table gives an empty one.
    """
    @F.pandas_udf("string")
    def extracted(column: pd.Series) -> pd.Series:
        return column.map(main_text, na_action=None)

    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("text", "n_chars")]
    found = pages.select(*kept, extracted(F.col(f"`{html}`")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet")
    return with_main_text(pages).select("page_id", "url", "text", "n_chars")
