"""Main text of web pages by two passes of block rules.

The page is read as a sequence of text blocks. The first pass decides the clear ones from their density
of stop words, length, link density and the section they stand in. What stays open, mostly short
blocks such as captions and one-word lines, inherits the label of the nearest decided neighbours.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import groupby

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

BLOCK_TAGS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead title tr ul".split()
)
#: Opening a tag ends the innermost open one of the first list, unless a tag of the second was opened since.
LIST_LIMITS = "ul ol dl menu table td th section article main aside nav".split()
IMPLIED_ENDS = {tag: (["p"], []) for tag in BLOCK_TAGS} | {
    "li": (["li"], LIST_LIMITS),
    "dt": (["dt", "dd"], LIST_LIMITS),
    "dd": (["dt", "dd"], LIST_LIMITS),
    "option": (["option"], ["select", "datalist", "optgroup"]),
    "optgroup": (["optgroup", "option"], ["select"]),
    "tr": (["tr"], ["table"]),
    "td": (["td", "th"], ["table", "tr"]),
    "th": (["td", "th"], ["table", "tr"]),
}
VOID_TAGS = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN_TAGS = set("head script style noscript template svg math iframe object canvas audio video button select datalist textarea label legend".split())
SIDE_TAGS = set("nav aside footer menu dialog".split())
MAIN_TAGS = set("article main".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Words in a class, id or role that name a part of the page beside its main text.
SIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|copyright|disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|"
    r"notices?|pagination|popup|promo\w*|recommend\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])", re.I
)

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = set(
    "the of and to in a is that it for was on are as with be by at from this have or not but which "
    "der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch es an er "
    "le la les de et en un une du que qui dans pour par sur est au avec pas plus ce "
    "el los las y del se con una su al lo como más pero sus esta".split()
)
WORD = re.compile(r"[^\W\d_]+")
LONG, SHORT = 140, 40
MANY_STOP_WORDS, SOME_STOP_WORDS, MANY_LINKS = 0.25, 0.1, 0.5
#: So many blocks of links in a row are a menu.
MENU = 3
#: A page whose stop words have a smaller share of its letters is in a language without a list here.
KNOWN_LANGUAGE = 0.05
#: Scripts that write a word in one to three characters, without spaces.
DENSE_SCRIPT = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af\U00020000-\U0003ffff]")


@dataclass
class Block:
    """Text of one block; `section` numbers the part of the page it stands in, `side` marks parts beside the main text."""

    text: str
    linked: int
    section: int
    main: bool
    side: bool


@dataclass
class Part:
    """The page, or an element whose tag or name puts it beside the main text. Some of these are wrappers around the main text."""

    parent: int
    named: bool = False  # marked by its name alone
    has_main: bool = False
    has_article: bool = False
    has_title: bool = False
    own: int = 0  # running text outside the parts in it
    whole: int = 0
    paragraphs: int = 0


TAG_END = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""")
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+)))?""")
NAME = re.compile("[a-zA-Z][^\\s/>]*")
RAW_TAGS = set("script style textarea noscript iframe template".split())


def markup(html: str) -> Iterator[tuple[str, str, str]]:
    """The page as ("text", text, ""), ("open", tag, attributes) and ("close", tag, "") in one pass.

    A comment, tag or script that never ends takes the rest of the page with it.
    """
    at, last = 0, html.rfind(">")
    while at < len(html):
        start = html.find("<", at)
        if start < 0:
            start = len(html)
        if start > at:
            yield "text", unescape(html[at:start]), ""
        closing = html.startswith("/", start + 1)
        name = NAME.match(html, start + 1 + closing)
        if not name and not html.startswith(("<!", "<?", "</"), start):
            yield "text", html[start : start + 1], ""
            at = start + 1
            continue
        if start > last:
            return
        if not name:
            end = html.find("-->", start + 4) + 2 if html.startswith("<!--", start) else html.find(">", start)
            if end < start:
                return
            at = end + 1
            continue
        whole = TAG_END.match(html, name.end())
        at = whole.end() if whole else html.index(">", start) + 1
        tag = name[0].lower()
        if closing:
            yield "close", tag, ""
            continue
        yield "open", tag, html[name.end() : at - 1]
        if tag in RAW_TAGS:
            end = re.compile(f"</{tag}", re.I).search(html, at)
            if not end:
                return
            at = end.start()


def _named_side(attributes: dict[str, str]) -> bool:
    return bool(SIDE_WORDS.search(" ".join(attributes.get(k, "") for k in ("class", "id", "role"))))


def _beside(parts: list[Part]) -> list[bool]:
    """For each part (the page first, parents before children), whether its text is beside the main text.

    A marked part counts as a wrapper if it holds a main element, or if it holds the first article or the
    title and more running text than all that is unmarked. Without any unmarked running text, a part that is
    only named so and holds several paragraphs and most of the page's running text is one as well.
    """
    for part in parts:
        part.whole = part.own
    for part in reversed(parts[1:]):
        above = parts[part.parent]
        above.whole += part.whole
        above.paragraphs += part.paragraphs
        above.has_main |= part.has_main
        above.has_article |= part.has_article
        above.has_title |= part.has_title
    beside, unmarked = [False], parts[0].own
    for part in parts[1:]:
        holds_text = (part.has_article or part.has_title and part.named) and part.whole > unmarked
        holds_most = part.named and not unmarked and part.paragraphs > 1 and 2 * part.whole > parts[0].whole
        beside.append(beside[part.parent] or not (part.has_main or holds_text or holds_most))
        unmarked += 0 if beside[-1] else part.own
    return beside


def blocks_of(html: str) -> list[Block]:
    """Visible text blocks in page order. Unclosed and crossing tags are closed with their parents."""
    blocks: list[Block] = []
    stack = [("", False, False, 0, 0)]  # tag, hidden, main, part, section
    marked, part_of = [Part(0)], []
    first: dict[str, int] = {}  # part with the first article and the first heading of each upper level
    places: defaultdict[str, list[int]] = defaultdict(list)  # where in the stack each tag is open
    parts: list[str] = []
    linked = links = sections = 0

    def end_block() -> None:
        nonlocal parts, linked
        if text := " ".join("".join(parts).split()):
            _, _, main, part, section = stack[-1]
            blocks.append(Block(text, linked, section, main, False))
            part_of.append(part)
            if len(text) >= SHORT and linked <= MANY_LINKS * len(text):
                marked[part].own += len(text)
                marked[part].paragraphs += 1
        parts, linked = [], 0

    def innermost(tags: list[str]) -> int:
        return max((places[t][-1] for t in tags if places[t]), default=0)

    def end_from(depth: int) -> None:
        while len(stack) > depth:
            places[stack.pop()[0]].pop()

    for kind, value, attribute_text in markup(html):
        _, hidden, main, part, section = stack[-1]
        if kind == "text":
            if not hidden:
                parts.append(value)
                linked += len(value) if links else 0
            continue
        if value in BLOCK_TAGS:
            end_block()
        if kind == "close":
            links -= value == "a" and links > 0
            ended, limits = IMPLIED_ENDS.get(value, ([], []))
            depth = innermost([value])
            if depth > (innermost(limits) if value in ended else 0):
                end_from(depth)
            continue
        if value in VOID_TAGS:
            parts.append(" ")
            continue
        links += value == "a"
        attributes = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attribute_text)}
        if value in IMPLIED_ENDS:
            ended, limits = IMPLIED_ENDS[value]
            depth = min((d for t in ended if places[t] and (d := places[t][-1]) > innermost(limits)), default=0)
            if depth:
                end_from(depth)
            _, hidden, main, part, section = stack[-1]
        # A form counts as named so: it is beside the main text unless it wraps the page. Headings in an article are its own.
        is_main, named = value in MAIN_TAGS, value == "form" or (_named_side(attributes) and not (main and value in HEADINGS))
        by_tag = value in SIDE_TAGS or (value == "header" and not main)
        is_side = by_tag or (named and value not in {"html", "body"} | MAIN_TAGS)
        is_hidden = value in HIDDEN_TAGS or "hidden" in attributes or "display:none" in attributes.get("style", "").replace(" ", "").lower()
        if (is_main and not main) or is_side:
            sections += 1
            section = sections
        if is_side:
            marked.append(Part(part, named=not by_tag))
            part = len(marked) - 1
        if not (hidden or is_hidden):
            marked[part].has_main |= value == "main"
            if value in {"h1", "h2"} or (value == "article" and not named):
                first.setdefault(value, part)
        places[value].append(len(stack))
        stack.append((value, hidden or is_hidden, main or is_main, part, section))
    end_block()
    if "article" in first:
        marked[first["article"]].has_article = True
    if title := [first[level] for level in ("h1", "h2") if level in first]:
        marked[title[0]].has_title = True
    beside = _beside(marked)
    for block, part in zip(blocks, part_of):
        block.side = beside[part]
    return blocks


def in_known_language(blocks: list[Block]) -> bool:
    """Whether the stop words tell anything about this page. Links and the parts beside the main text don't count."""
    words = [w for b in blocks if not b.side and b.linked <= MANY_LINKS * len(b.text) for w in WORD.findall(b.text.lower())]
    return sum(len(w) for w in words if w in STOP_WORDS) >= KNOWN_LANGUAGE * sum(map(len, words))


def full_of_links(block: Block) -> bool:
    return block.linked > MANY_LINKS * len(block.text)


def single_links(blocks: list[Block]) -> set[int]:
    """Places of blocks in an article that are links themselves, such as its title, but no row of links like a menu."""
    found = set()
    for linked, run in groupby(range(len(blocks)), lambda i: blocks[i].main and not blocks[i].side and full_of_links(blocks[i])):
        if linked and len(places := list(run)) < MENU:
            found.update(places)
    return found


def first_label(block: Block, known_language: bool = True) -> bool | None:
    """True for main text, False for the rest, None where the block alone doesn't tell.

    Without a known language, length and links decide. A long block in another alphabet stays open on any page.
    """
    if block.side or full_of_links(block):
        return False
    if not known_language:
        return len(block.text) + 2 * len(DENSE_SCRIPT.findall(block.text)) >= LONG or None
    words = WORD.findall(block.text.lower())
    density = sum(w in STOP_WORDS for w in words) / max(1, len(words))
    if len(block.text) >= LONG and density >= SOME_STOP_WORDS or len(block.text) >= SHORT and density >= MANY_STOP_WORDS:
        return True
    if len(block.text) >= LONG and not block.main and density == 0:
        latin = sum(len(w) for w in words if w[0] < "\u0250")
        return False if 2 * latin >= sum(map(len, words)) else None
    return None


def main_blocks(blocks: list[Block]) -> list[str]:
    """Texts of the blocks that the two passes keep.

    Neighbours are looked for inside the same section, as a menu next to a short article says nothing
    about it. Where they disagree the nearer one wins, and main text wins a tie. A section without any
    decided block keeps its open ones if it is marked as main text, or if the page marks none.
    """
    known = in_known_language(blocks)
    labels = [first_label(b, known) for b in blocks]
    for i in single_links(blocks):
        labels[i] = None
    marked = any(b.main for b in blocks)

    def nearest(order: range) -> list[tuple[int, bool]]:
        """For each block, distance to and label of the last decided block of its section in this order."""
        seen: dict[int, tuple[int, bool]] = {}
        found = [(len(blocks), False)] * len(blocks)
        for i in order:
            section = blocks[i].section
            if labels[i] or labels[i] is False and not blocks[i].main:  # links inside an article don't speak for the text around them
                seen[section] = (i, labels[i])
            elif labels[i] is None and section in seen:
                found[i] = (abs(i - seen[section][0]), seen[section][1])
        return found

    before, after = nearest(range(len(blocks))), nearest(range(len(blocks) - 1, -1, -1))
    kept = []
    for block, label, a, b in zip(blocks, labels, before, after):
        if label is None:
            near = min(a[0], b[0])
            label = block.main or not marked if near == len(blocks) else any(good for away, good in (a, b) if away == near)
        if label:
            kept.append(block.text)
    return kept


def extract_main_text(html: Column) -> Column:
    """Main text of each whole page, blocks joined by one space; empty for null pages and pages without any."""

    @pandas_udf("string")
    def main_text(pages: pd.Series) -> pd.Series:
        return pd.Series([" ".join(main_blocks(blocks_of(h))) if h else "" for h in pages], dtype=object)

    return main_text(html)
