"""Main text of web pages by two-pass block rules.

The first pass splits a page into blocks and classifies each by its place in the page, link density, stop-word
density and length. Blocks too short to tell then take the label of their nearest decided neighbour in
the same section, so a two-word paragraph stays with its article and a two-word menu entry goes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The most frequent function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset(
    "the of and to in is that it for was on are with as be by this from at an not or have "
    "der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch es "
    "le la les de et des un une du que qui dans est pour pas sur au par avec il "
    "el los en y las del se por con para una su al lo como "
    "di che non per sono della uma não os com het een van niet voor".split()
)
_SKIPPED = ("script", "style", "noscript", "template", "svg", "iframe", "object", "select", "textarea", "math", "title")
_OUTSIDE = frozenset("nav footer aside form menu dialog button head".split())
_CONTAINERS = _OUTSIDE | frozenset("html body main article section div header ul ol dl table figure details center".split())
_BREAKS = _CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr td th thead tbody tfoot caption pre blockquote address figcaption hr summary fieldset legend".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|gdpr|popup|modal|comments?|respond|replies|disqus"
    r"|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|topbar|share|sharing|social|related|recommended|newsletter"
    r"|subscribe|signup|login|widget|pagination|pager|skip)(?=$|[\s_-])",
    re.IGNORECASE,
)
# Names of what readers or advertisers wrote, which can be longer than the main text.
_BY_OTHERS = re.compile(r"ads?|advert\w*|sponsor\w*|promo\w*|comments?|respond|replies|disqus", re.IGNORECASE)
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<skip>" + "|".join(_SKIPPED) + r")\b[^>]*>.*?(?:</(?P=skip)\s*>|\Z)"
    r"""|<(?P<close>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>""",
    re.DOTALL | re.IGNORECASE,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)|\b(hidden)\b""", re.IGNORECASE)
_GOOD, _BAD, _OPEN = "good", "bad", "open"
_LONG, _DENSE, _LINKED = 140, 0.25, 0.4


@dataclass
class Block:
    """A run of text without a block-level break.

    ``section`` numbers the article or part that holds it, ``named`` the innermost container with a boilerplate name.
    """

    section: int
    in_article: bool
    outside: bool
    heading: bool = False
    named: int = 0
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def split_blocks(html: str) -> list[Block]:
    """Blocks with text, in page order. Tags may be unclosed; an end tag closes what it left open."""
    # Each open container: name, is it outside the main text, is it in an article, its section, its named container.
    stack: list[tuple[str, bool, bool, int, int]] = [("", False, False, 0, 0)]
    # Each container with a boilerplate name: the one around it, and the words of its name. Then the one around each section.
    containers: list[tuple[int, frozenset[str]]] = [(0, frozenset())]
    around = [0]
    blocks: list[Block] = [Block(0, False, False)]
    sections = position = links = 0

    def add(text: str) -> None:
        if text:
            blocks[-1].parts.append(text)
            if links:
                blocks[-1].linked += len(text.strip())

    for match in _TAG.finditer(html):
        add(html[position : match.start()])
        position = match.end()
        name = (match["name"] or "").lower()
        if not name:
            continue
        closing = bool(match["close"])
        if name == "a":
            links = 0 if closing else 1
        elif name == "br" or name == "img":
            add(" ")
        if name not in _BREAKS:
            continue
        if name in _CONTAINERS:
            links = 0
            if not closing:
                _, outside, article, section, inside = stack[-1]
                named = " ".join(a or b for a, b in _NAMED.findall(match["attributes"])).replace('"', " ").replace("'", " ")
                outside = outside or name in _OUTSIDE or (name == "header" and not article)
                words = frozenset(word.strip().strip("_-").lower() for word in _BOILERPLATE_NAMES.findall(named))
                if words and name not in ("html", "body", "main", "article"):
                    containers.append((inside, words))
                    inside = len(containers) - 1
                if name in ("article", "main"):
                    sections, article = sections + 1, True
                    section = sections
                    around.append(inside)
                stack.append((name, outside, article, section, inside))
            elif any(name == opened for opened, *_ in stack):
                while stack.pop()[0] != name:
                    pass
        elif not closing and _BOILERPLATE_NAMES.search(" ".join(a for a, _ in _NAMED.findall(match["attributes"])).replace('"', " ")):
            blocks.append(Block(stack[-1][3], stack[-1][2], True))
            continue
        blocks.append(Block(stack[-1][3], stack[-1][2], stack[-1][1], not closing and name in _HEADINGS, stack[-1][4]))
    add(html[position:])
    for block in blocks:
        block.text = " ".join(unescape("".join(block.parts)).split())
    blocks = [block for block in blocks if block.text]
    boilerplate = _boilerplate_containers(blocks, containers, around)
    for block in blocks:
        block.outside = block.outside or block.named in boilerplate
    return blocks


def _boilerplate_containers(blocks: list[Block], containers: list[tuple[int, frozenset[str]]], around: list[int]) -> set[int]:
    """The named containers whose text is boilerplate, as their own name or that of one around them says.

    A name says nothing if its container holds the article with the most text, or most of the page's text, as
    "no-sidebar" around a whole page does. Neither does a word that names the parts which together hold most of it.
    Text counts without links, and less in short blocks.
    """
    own, sections = [0.0] * len(containers), [0.0] * len(around)
    for block in blocks:
        if not block.outside:
            size = max(len(block.text) - block.linked, 0)
            own[block.named] += size * min(1, size / _LONG)
            if block.section or not block.named:
                sections[block.section] += size * min(1, size / _LONG)
    held = own.copy()
    for at in range(len(containers) - 1, 0, -1):
        held[containers[at][0]] += held[at]

    def most(size: float, words: frozenset[str]) -> bool:
        return size > held[0] * (0.9 if any(map(_BY_OTHERS.fullmatch, words)) else 0.5)

    spared = {at for at, (_, words) in enumerate(containers) if most(held[at], words)}
    at = around[sections.index(max(sections))]
    while at:
        spared.add(at)
        at = containers[at][0]
    told, by_word = [frozenset()], Counter()
    for at, (parent, words) in enumerate(containers[1:], 1):
        told.append(told[parent] if at in spared else told[parent] | words)
        by_word.update(dict.fromkeys(told[at], own[at]))
    common = {word for word, size in by_word.items() if most(size, frozenset([word]))}
    return {at for at, words in enumerate(told) if words - common}


def _other_script(text: str) -> bool:
    """Is most of the text in a script that no stop word is written in? Length and links then decide alone."""
    return not text.isascii() and 2 * sum(char > "\u024f" for char in text) > len(text)


def _stop_words(text: str) -> tuple[int, int]:
    """How many words of a text are stop words, and how many words it has."""
    words = text.lower().split()
    return sum(word.strip(".,;:!?\"'()") in STOP_WORDS for word in words), len(words)


def has_listed_language(blocks: list[Block]) -> bool:
    """Do the page's long blocks hold as many stop words as texts in the listed languages do?"""
    long = [b for b in blocks if not b.outside and len(b.text) >= _LONG and b.linked <= _LINKED * len(b.text)]
    counts = [_stop_words(block.text) for block in long]
    return sum(found for found, _ in counts) >= _DENSE * sum(words for _, words in counts)


def classify(block: Block, listed: bool = True) -> str:
    """First pass: good, bad, or open where a block is too short or too plain to tell.

    Stop words count only on pages in a ``listed`` language; on others length and links decide.
    """
    if block.outside:
        return _BAD
    length = len(block.text)
    if block.linked > _LINKED * length and not (block.in_article and length > _LONG):
        return _OPEN if block.in_article else _BAD
    found, words = _stop_words(block.text)
    density = found / words
    if length >= _LONG and (density >= _DENSE or not listed or _other_script(block.text)):
        return _GOOD
    if block.in_article:
        return _OPEN
    return _BAD if length >= _LONG and density < _DENSE / 4 else _OPEN


def main_text(html: str) -> str:
    """Text of the good blocks, one line each.

    Second pass: an open block takes the label of the nearest decided block of its section (the one before
    it if two are as near, for a heading the one after it). In a section without decided blocks, an article's blocks are good and others bad.
    """
    blocks = split_blocks(html)
    listed = has_listed_language(blocks)
    labels = [classify(block, listed) for block in blocks]
    before = _nearest(blocks, labels, range(len(blocks)))
    after = _nearest(blocks, labels, range(len(blocks) - 1, -1, -1))
    kept = []
    for i, (block, label) in enumerate(zip(blocks, labels, strict=True)):
        if label == _OPEN:
            sides = (after[i], before[i]) if block.heading else (before[i], after[i])
            near = [(abs(i - at), side, labels[at]) for side, at in enumerate(sides) if at is not None]
            label = min(near)[2] if near else (_GOOD if block.in_article else _BAD)
        if label == _GOOD:
            kept.append(block.text)
    return "\n".join(kept)


def _nearest(blocks: list[Block], labels: list[str], order: range) -> list[int | None]:
    """For each block the last decided block of its section in the given direction.

    Menus, adverts and comments inside an article say nothing about the text around them.
    """
    last: dict[int, int] = {}
    out: list[int | None] = [None] * len(blocks)
    for i in order:
        out[i] = last.get(blocks[i].section)
        if labels[i] != _OPEN and not (blocks[i].outside and blocks[i].in_article):
            last[blocks[i].section] = i
    return out


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py() or "") for html in batch.column(2)]
        sizes = pa.array([len(text) for text in texts], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), sizes], names=_COLUMNS)


_COLUMNS = ["page_id", "url", "text", "n_chars"]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, text (empty if there is none) and its length in code points.

    Takes page_id, url and html; a null html counts as empty. White space in a block becomes one space,
    character references are decoded, and blocks are joined by a line break in page order.
    """
    chosen = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html"))
    return chosen.mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
