"""The main text of web pages by two passes over their blocks.

The first pass decides the blocks that stop words, length, links and the page's own marks make
plain. Stop words only count where the language is one of those they are known for. Short blocks between them, such as headings and one-line paragraphs, say little by
themselves; the second pass gives them the label of the nearest decided neighbours.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from has have he in is it not of on or that the this to was were which with you
auf aus bei das dem den der des die ein eine er für ist im mit nicht sich sie sind und von war wie zu zum
au aux avec ce ces dans du elle est et il je le les ne ou par pas pour que qui sur un une vous
con de del el en es esta la las lo los más no para pero por se sin sobre su sus una y
""".split())
#: Elements that start a new block of text.
BLOCKS = frozenset("""
address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th
thead tr ul
""".split())
#: Elements without readable text.
UNREAD = frozenset("button canvas datalist head iframe noscript object script select style svg template textarea title".split())
#: The only elements that a head can hold; any other one ends it, as its end tag may be left out.
HEAD_ELEMENTS = frozenset("base link meta noscript script style template title".split())
#: Elements that a list to choose from can hold, or a button; others end it if its end tag is missing.
CHOICE_ELEMENTS = frozenset("div hr li ol option ul".split())
#: Elements, and whole names in a class, id or role, that mark what surrounds an article.
FRAME_ELEMENTS = frozenset("aside dialog footer form menu nav".split())
FRAME_NAMES = frozenset("""
ad ads advert advertisement banner breadcrumb breadcrumbs contentinfo cookie cookie-banner cookie-consent cookie-notice
cookies copyright footer main-menu main-nav menu modal nav navbar navigation newsletter notice page-footer pagination
popup promo share share-buttons sidebar site-footer site-header site-nav social social-share sponsor sponsored subscribe
widget
""".split())
#: Names of blocks whose own <article> elements are readers' comments or other articles' teasers.
REPLY_NAMES = frozenset("""
comment comment-list comments comments-area disqus disqus_thread related related-articles related-posts reply
""".split())
MAIN_ELEMENTS = frozenset(("article", "main"))
#: Their ids are targets of links and say what the text is about.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

#: Words; in scripts without spaces between words, runs of about a word's length.
WORD = re.compile(r"[\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]{1,2}|[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff]{1,5}|[^\W\d_]+")
LATIN = re.compile(r"[a-z\u00aa-\u024f\u1e00-\u1eff]")

LONG_WORDS = 12
STOP_SHARE = 0.2
LINK_SHARE = 0.5


class _Blocks(HTMLParser):
    """Collects [text, characters in links, container] for each block; container: (number, kind).

    Kinds are "page", "main", "frame", and "marked" for a frame by its name alone: layouts name the
    blocks around an article too, so an article or main element in there is main all the same.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, tuple[int, str]]] = []
        self.open: list[tuple[str, tuple[int, str]]] = []
        self.inside, self.count = (0, "page"), 0
        self.unread: str | None = None
        self.links = 0
        self.text: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.blocks.append((text, self.linked, self.inside))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unread == "head" and tag not in HEAD_ELEMENTS or (
                self.unread in ("select", "button") and tag in BLOCKS and tag not in CHOICE_ELEMENTS):
            self.unread = None
        if self.unread:
            return
        if tag in UNREAD:
            self.unread = tag
            return
        if tag == "a":
            self.links = 1
        elif tag == "br":
            self.text.append(" ")
        if tag not in BLOCKS:
            return
        self.end_block()
        self.links = 0
        if tag in VOID or tag == "p":
            return
        self.open.append((tag, self.inside))
        kind = self.inside[1]
        if kind == "frame":
            return
        if tag in MAIN_ELEMENTS:
            inner = "main"
        elif tag in FRAME_ELEMENTS or tag == "header" and kind != "main":
            inner = "frame"
        else:
            judged = ("class", "role") if tag in HEADINGS else ("class", "id", "role")
            names = {n for k, v in attrs if k in judged and v for n in v.lower().split()} if tag not in ("html", "body") else set()
            inner = "frame" if names & REPLY_NAMES else "marked" if names & FRAME_NAMES else kind
        if inner != kind:
            self.count, self.inside = self.count + 1, (self.count + 1, inner)

    def handle_endtag(self, tag: str) -> None:
        if self.unread:
            if tag == self.unread:
                self.unread = None
            return
        if tag == "a":
            self.links = 0
        if tag not in BLOCKS:
            return
        self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.inside = self.open[i][1]
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if not self.unread:
            self.text.append(data)
            self.linked += self.links and len(data)


def first_pass(blocks: list[tuple[str, int, tuple[int, str]]]) -> list[bool | None]:
    """For each block True for text, False for what surrounds it, None where the block alone can't tell.

    Long blocks are always decided. Outside a marked article they need stop words, unless these say
    nothing: in another script, or on a page whose long blocks together have too few of them. Links
    only count against blocks out there: an article has linked headings and lists of sources.
    """
    labels: list[bool | None] = []
    unsure, stops, total = [], 0, 0
    for i, (text, linked, (_, kind)) in enumerate(blocks):
        if kind in ("frame", "marked") or kind == "page" and linked > LINK_SHARE * len(text):
            labels.append(False)
            continue
        words = WORD.findall(text.lower())
        if len(words) < LONG_WORDS:
            labels.append(None)
            continue
        known = sum(w in STOP_WORDS for w in words)
        labels.append(True)
        if known < STOP_SHARE * len(words) and 2 * sum(LATIN.match(w) is not None for w in words) < len(words):
            continue
        stops, total = stops + known, total + len(words)
        if kind != "main" and known < STOP_SHARE * len(words):
            unsure.append(i)
    if stops >= STOP_SHARE * total:
        for i in unsure:
            labels[i] = False
    return labels


def second_pass(labels: list[bool | None], containers: list[tuple[int, str]]) -> list[bool]:
    """Undecided blocks take the label of the nearest decided block, text if two are as near.

    In a marked article only its own blocks count; if it has no decided ones, it is text.
    """
    def nearest(order: range) -> list[tuple[float, bool | None]]:
        seen: dict[object, tuple[int, bool]] = {}
        found: list[tuple[float, bool | None]] = [(float("inf"), None)] * len(labels)
        for i in order:
            scope = containers[i] if containers[i][1] == "main" else None
            if labels[i] is not None:
                seen[scope] = seen[None] = (i, labels[i])
            elif scope in seen:
                found[i] = (abs(i - seen[scope][0]), seen[scope][1])
        return found

    above, below = nearest(range(len(labels))), nearest(range(len(labels) - 1, -1, -1))
    result = []
    for label, inside, (up, up_label), (down, down_label) in zip(labels, containers, above, below):
        if label is None:
            if up_label is None and down_label is None:
                label = inside[1] == "main"
            elif up == down:
                label = bool(up_label or down_label)
            else:
                label = up_label if up < down else down_label
        result.append(bool(label))
    return result


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one to a line."""
    page = _Blocks()
    page.feed(html or "")
    page.close()
    page.end_block()
    chosen = second_pass(first_pass(page.blocks), [b[2] for b in page.blocks])
    return "\n".join(b[0] for b, keep in zip(page.blocks, chosen) if keep)


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in ``text_col``.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts and styles go; the
    article's blocks stay whole, each on its own line, with character references decoded and
    white space made single. A page without text, and a null page, give an empty string.
    Repeated pages give equal texts; a column named ``text_col`` is replaced.
    """
    @F.pandas_udf(StringType())
    def texts(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in series:
            yield pages.map(main_text, na_action=None).astype(object)

    return pages.withColumn(text_col, texts(F.coalesce(F.col(html_col), F.lit(""))))
