"""The main text of web pages: articles without menus, notices, adverts and comments.

A page is cut into blocks, such as headings, paragraphs and list entries, which are
judged in two passes. The first looks at each block alone: many links or a container
for menus, adverts or comments make it furniture; enough words, a good part of them
stop words, make it prose. The second settles what is left, mostly short blocks and
texts without stop words: each follows the nearest block that the first pass decided
by its words.
"""

from __future__ import annotations

import html
import re
from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    """
    a an and are as at be been but by for from had has have he her his i in is it its not of on or she that the
    their there they this to was we were which who will with you
    au aux avec ce ces dans de des du elle en est et il ils la le les leur mais ne nous on ou par pas plus pour
    que qui sa se ses son sont sur un une vous
    als am auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich im in ist mit nach
    nicht noch oder sich sie sind so über um und von vor war wie wir wird zu zum zur
    al como con del el ella ellos entre era es esta este fue ha hay la las lo los más muy no o para pero por
    que se sin sobre son su sus también un una y ya
    """.split()
)

# Elements that hold no text for readers; what they enclose is skipped whole.
_UNREAD = "script|style|title|textarea|template|noscript|iframe|svg|select|button"
_INSIDE = r"""(?:"[^"<]{0,999}"|'[^'<]{0,999}'|[^<>])*+"""
# Every alternative consumes what it has scanned, so a page is read in linear time.
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:{_UNREAD}(?=[\s/>])){_INSIDE}>|<[!?][^<>]*>|<(?P<end>/?)(?P<tag>[a-z][^\s/<>]*)(?P<inside>{_INSIDE})>",
    re.I | re.S,
)
_UNREAD_END = {tag: re.compile(rf"</{tag}\s*>|\Z", re.I) for tag in _UNREAD.split("|")}

_BLOCKS = frozenset(
    """
    address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul
    """.split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_FURNITURE = frozenset("nav aside footer form menu dialog".split())
# Parts of class names, ids and roles that tell what an element is for.
_PURPOSES = frozenset(
    """
    ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disclaimer footer menu modal nav navbar navigation newsletter notice notices popup
    promo promotion related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget
    """.split()
)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class BlockRules:
    """Where more than ``max_link_share`` of the characters are links, a block is
    furniture; with ``min_words`` words, ``min_stop_share`` of them stop words, it is prose."""

    max_link_share: float = 0.5
    min_words: int = 10
    min_stop_share: float = 0.1


@dataclass
class _Element:
    tag: str
    link: bool = False
    furniture: bool = False
    # The article or main element that encloses the text, counted through the page.
    article: int = 0
    main: int = 0


@dataclass
class Block:
    """A run of text between block elements."""

    within: _Element
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    text: str = ""

    def judge(self, rules: BlockRules) -> bool | None:
        """True for prose, False for furniture, None if its words cannot tell."""
        if self.link_chars > rules.max_link_share * sum(map(len, self.parts)):
            return False
        found = _WORD.findall(self.text.lower())
        if len(found) >= rules.min_words and sum(w in STOP_WORDS for w in found) >= rules.min_stop_share * len(found):
            return True
        return None


def _serves_furniture(inside: str) -> bool:
    """Whether class, id or role name a purpose beside the main text."""
    for groups in _NAMES.findall(inside):
        for name in "".join(groups).lower().split():
            first, *rest = re.split(r"[-_]+", name)
            if first in _PURPOSES or (first not in ("has", "no", "with", "without") and not _PURPOSES.isdisjoint(rest)):
                return True
    return False


def _open(parent: _Element, tag: str, inside: str, number: int) -> _Element:
    furniture = parent.furniture or tag in _FURNITURE
    # A header inside an article is its own; elsewhere it is the site's.
    furniture |= tag == "header" and not (parent.article or parent.main)
    # Pages name what they contain on their outermost elements.
    furniture |= tag not in ("html", "body", "main") and _serves_furniture(inside)
    article = number if tag == "article" and not parent.article else parent.article
    main = number if tag == "main" and not parent.main else parent.main
    return _Element(tag, parent.link or tag == "a", furniture, article, main)


def blocks_of(page: str) -> Iterator[Block]:
    """The blocks of a page that hold text, in order, white space made single spaces."""
    stack, counts = [_Element("")], {}
    block, at = Block(stack[0]), 0

    def close(tag: str) -> None:
        while counts.get(tag):
            last = stack.pop().tag
            counts[last] -= 1
            if last == tag:
                break

    def read(raw: str) -> None:
        if raw:
            text = html.unescape(raw)
            block.parts.append(text)
            if stack[-1].link:
                block.link_chars += len(text)

    def finished() -> bool:
        block.text = " ".join("".join(block.parts).split())
        return bool(block.text)

    while found := _MARKUP.search(page, at):
        read(page[at : found.start()])
        at, tag = found.end(), found["tag"]
        if tag is None:
            opened = re.match(rf"<({_UNREAD})", found[0], re.I)
            at = _UNREAD_END[opened[1].lower()].search(page, at).end() if opened else at
            continue
        tag = tag.lower()
        if tag == "br":
            read(" ")
        if tag in _BLOCKS:
            if finished():
                yield block
            close("p")  # a paragraph ends where the next block starts
        if found["end"]:
            close(tag)
        elif tag not in _VOID:
            if tag == "a":
                close("a")
            stack.append(_open(stack[-1], tag, found["inside"], found.start() + 1))
            counts[tag] = counts.get(tag, 0) + 1
        if tag in _BLOCKS:
            block = Block(stack[-1])
    read(page[at:])
    if finished():
        yield block


def _follow_neighbours(verdicts: list[bool | None]) -> list[bool]:
    """Undecided blocks get the verdict of the nearest decided one, of two equally near
    ones the more favourable; without any they are prose."""
    decided = [i for i, v in enumerate(verdicts) if v is not None]

    def follow(i: int) -> bool:
        k = bisect(decided, i)
        near = [(abs(j - i), not verdicts[j]) for j in decided[max(k - 1, 0) : k + 1]]
        return not min(near)[1] if near else True

    return [follow(i) if v is None else v for i, v in enumerate(verdicts)]


def main_text_of(page: str, rules: BlockRules = BlockRules()) -> str:
    """The main text of one page, a line for each block.

    If articles are marked as such, or else a main part, only what lies in them counts,
    and blocks follow neighbours in their own article.
    """
    open_blocks = [b for b in blocks_of(page) if not b.within.furniture]
    for place in ("article", "main"):
        if any(getattr(b.within, place) for b in open_blocks):
            break
    parts: dict[int, list[Block]] = {}
    for b in open_blocks:
        parts.setdefault(getattr(b.within, place), []).append(b)
    if len(parts) > 1:
        parts.pop(0, None)
    lines = []
    for blocks in parts.values():
        kept = _follow_neighbours([b.judge(rules) for b in blocks])
        lines += [b.text for b, prose in zip(blocks, kept) if prose]
    return "\n".join(lines)


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules(), *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col``, ``url_col``, ``text`` and ``n_chars`` (its characters) of every page.

    One row per input row, repeated and null ids included. A null or empty page, or one
    without prose, has an empty text. Pages are read whole, in time that grows with
    their length, however broken their markup is. Other columns are ignored.
    """

    @F.pandas_udf("string")
    def extracted(markup: pd.Series) -> pd.Series:
        return markup.map(lambda page: main_text_of(page, rules))

    text = extracted(F.coalesce(F.col(html_col).cast("string"), F.lit("")))
    found = pages.select(F.col(id_col), F.col(url_col), text.alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
