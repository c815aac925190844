"""Main text of web pages by composite text density.

A page becomes a tree of block elements. Each block's density is its
characters per tag, adjusted for links: text inside links counts against it.
The block whose children's densities sum highest holds the article (Sun, Song
and Liao, "DOM based content extraction via text density"). The least density
on the path from there to the body is the threshold that neighbouring blocks
must reach to count as a part of it.

Menus, notices, reader comments and the like are set apart first, by tag and by
name. Forms and names can mislead, so a block that holds the article stays in.
"""

from __future__ import annotations

import heapq
import html
import math
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from carelens.llm.text import add_columns

# Elements whose text isn't part of the page's text.
RAW = {"script", "style", "noscript", "template", "iframe", "object", "svg", "textarea", "title", "math", "canvas", "video", "audio"}
# Elements that surround an article.
APART = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "head", "fieldset", "label", "input"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that begin a block of text of their own.
BLOCKS = {
    "html", "body", "main", "article", "section", "header", "div", "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt",
    "dd", "blockquote", "pre", "figure", "figcaption", "table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption", "address", "hgroup",
    "details", "summary", "center", "hr", "search",
} | APART
# Parts of a form or of the page's frame; whatever they hold, it isn't an article.
CONTROLS = {"button", "select", "label", "input", "head"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Words in class, id or role that mark menus, adverts, notices and reader comments.
MARKS = set(
    "ad ads advert advertisement adverts advertising banner sponsor sponsored promo promotion nav navbar navigation menu breadcrumb breadcrumbs "
    "footer sidebar cookie cookies consent gdpr notice popup modal newsletter subscribe subscription signup login share sharing social "
    "comment comments disqus respond reply replies related recommended pagination pager toolbar contentinfo complementary search".split()
)
COMMENTS = {"comment", "comments", "reply", "replies"}
# Words that leave a name's meaning as it is: an "ad-box" is an "ad", but "social-science" isn't "social".
NEUTRAL = set(
    "area bar block body bottom box container content form global inner item items left link links list main message outer overlay page panel "
    "policy post primary right secondary section site slot text thread top unit widget wrap wrapper".split()
)
# How surely a block stands apart from the article.
MAYBE, LIKELY, SURELY = 1, 2, 3
# A block that likely stands apart is the article if it has this many characters, and so many times the text of all others.
LEAST_CHARS, LEAST_TIMES = 200, 10
# What an element's start ends first, if it is open: an end tag that may be left out.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "tbody": {"thead", "tbody", "tr", "td", "th"}, "tfoot": {"tbody", "tr", "td", "th"},
}
MAY_END = set().union(*ENDS.values())
# A search for an open element to end stops here.
FENCES = {"table", "ul", "ol", "dl", "body", "html"}

# A quote opens a value only right after the equals sign; elsewhere it is an ordinary character.
_ATTRIBUTE = r"[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z)|[^\s>\"'][^\s>]*+|(?=>|\Z)))?+"
_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)(([\s/]++|{_ATTRIBUTE})*+)(?:>|\Z)", re.S | re.A
)
_VALUES = re.compile(r"([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:\"([^\"]*+)|'([^']*+)|([^\s>\"'][^\s>]*+))[\"']?)?+", re.A)
_LAYOUT = re.compile(r"\b(?:has|with|without|no)[-_ ][a-z]+")  # says what stands beside it
_SHOWN = re.compile(r":(?:block|flex|grid|inline|table|contents)")  # on some screens


class Linked(str):
    """Text inside a link."""


@dataclass
class Block:
    """A block element: its parts are texts and blocks in page order."""

    tag: str
    parent: Block | None = None
    apart: int = 0  # unless 0, its text isn't the article's, whatever its density
    names: str = ""  # those that set it apart
    parts: list = field(default_factory=list)
    chars: int = 0
    tags: int = 1
    link_chars: int = 0
    link_tags: int = 0
    unlinked: int = 0  # characters outside links that may be an article's
    holds: frozenset = frozenset()  # which of article, main and h1 are in it
    depth: int = 0
    in_article: bool = False
    # The innermost open element of each kind whose end tag may be left out, up to the nearest fence.
    unended: dict[str, Block] = field(default_factory=dict)

    def __post_init__(self) -> None:
        """What surrounds a block is passed down, so that nothing has to look for it level by level."""
        self.in_article = self.tag in ("article", "main")
        if self.parent is not None:
            self.depth, self.in_article = self.parent.depth + 1, self.in_article or self.parent.in_article
            self.unended = {} if self.tag in FENCES else self.parent.unended
        if self.tag in MAY_END:
            self.unended = {**self.unended, self.tag: self}

    def blocks(self) -> list[Block]:
        return [part for part in self.parts if isinstance(part, Block) and not part.apart]


def _marked(tag: str, attributes: str) -> tuple[int, str]:
    """How surely an element's names or state say that it isn't article text, and the names that do."""
    if not attributes or tag in ("body", "html", "main"):
        return 0, ""
    values = {}
    for name, *value in _VALUES.findall(attributes):
        values.setdefault(name.lower(), "".join(value))
    names = [values.get(name, "") for name in ("class", "id", "role")]
    out, found = 0, []
    if (
        "hidden" in values or values.get("aria-hidden", "").lower() == "true" or re.search(r"display\s*:\s*none", values.get("style", ""), re.I)
        or "hidden" in names[0].split() and not _SHOWN.search(names[0])
    ):
        out = LIKELY
    marks = COMMENTS if tag == "article" else MARKS
    for name in _LAYOUT.sub(" ", re.sub("([a-z])([A-Z])", r"\1-\2", " ".join(names)).lower()).split():
        words = set(re.split("[^a-z]+", name)) - {""}
        if not marks.isdisjoint(words):
            found.append(name)
            plain = words <= MARKS | NEUTRAL
            out = max(out, MAYBE if not plain else LIKELY if COMMENTS.isdisjoint(words) else SURELY)
    return out, " ".join(found)


def _size(text: str) -> int:
    return len(text) - text.count(" ") if text.strip() else 0


def parse(page: str) -> Block:
    """The page's tree of blocks; missing, misplaced and cut-off tags are tolerated."""
    root = here = Block("html")
    links, at, lower = 0, 0, None
    opened: Counter[str] = Counter()  # open elements by tag: most stray end tags need no search

    def leave(block: Block) -> Block:
        """End ``block`` and all that is open in it."""
        inner = here
        while inner is not block.parent:
            opened[inner.tag] -= 1
            inner = inner.parent
        return inner

    def write(text: str) -> None:
        if text:
            text = html.unescape(text) if "&" in text else text
            here.parts.append(Linked(text) if links else text)
            size = _size(text)
            here.chars += size
            here.link_chars += size if links else 0

    while True:
        found = _TAG.search(page, at)
        write(page[at : found.start() if found else len(page)])
        if found is None:
            return root
        at = found.end()
        if found[2] is None:
            continue
        tag, closing = found[2].lower(), bool(found[1])
        last = found[4] or ""
        if tag in ("svg", "math") and last.endswith("/") and not last.strip("/ \t\n\f\r"):
            continue  # it closes itself
        if tag in RAW and not closing:
            lower = page.lower() if lower is None else lower
            end = lower.find("</" + tag, at) if len(lower) == len(page) else page.find("</" + found[2], at)
            at = len(page) if end < 0 else end
        elif tag == "a":
            links = 0 if closing else 1
            here.link_tags += not closing
            here.tags += not closing
        elif tag not in BLOCKS:
            here.tags += not closing
            if tag == "br":
                here.parts.append(" ")
        elif closing:
            if opened[tag]:
                block = here
                while block.tag != tag:
                    block = block.parent
                here, links = leave(block), 0
        elif tag not in ("html", "body"):
            ends = ENDS.get(tag, ())
            unended = [here.unended[end] for end in ends if end in here.unended]
            if unended:
                here = leave(max(unended, key=lambda block: block.depth))
                while here.tag in ends:
                    here = leave(here)
            while here.tag == "p" or here.tag in HEADINGS and tag in HEADINGS:  # a paragraph ends where a block begins
                here = leave(here)
            links = 0
            # A site's header stands outside its article.
            apart = LIKELY if tag in APART or tag == "header" and not here.in_article else 0
            apart = SURELY if tag in CONTROLS else MAYBE if tag in ("form", "fieldset") else apart
            marked, names = _marked(tag, found[3])
            block = Block(tag, here, max(apart, marked), names)
            here.parts.append(block)
            if tag not in VOID:
                here = block
                opened[tag] += 1


def _within(block: Block | None, tags: tuple) -> Block | None:
    """The outermost of ``tags`` around a block."""
    found = None
    while block is not None:
        found = block if block.tag in tags else found
        block = block.parent
    return found


def _keep_article(root: Block) -> None:
    """Take back in what was set apart but holds the article: it has more unlinked text than all that stands outside such blocks.

    An article or main element in sight says where the article is. Then only
    blocks inside it, or with another such element, come into question.
    """
    every, open_ = [], [root]
    while open_:
        every.append(open_.pop())
        open_ += [part for part in every[-1].parts if isinstance(part, Block)][::-1]
    if not any(block.apart for block in every):
        return
    for block in reversed(every):
        block.unlinked += block.chars - block.link_chars
        if block.apart != SURELY and block.parent is not None:
            block.parent.unlinked += block.unlinked
            block.parent.holds |= block.holds | {block.tag} & {"article", "main", "h1"}
    number = {id(block): n for n, block in enumerate(every)}
    named: dict[str, list[Block]] = {}
    for block in every:
        if block.apart == MAYBE and block.names:
            named.setdefault(block.names, []).append(block)

    seen: set[int] = set()
    inside: set[int] = set()  # of those in sight, what an article holds
    text = Counter()  # unlinked characters in sight, whether inside or not
    waiting, refused = [], []  # blocks apart whose parent is in sight, longest first

    def show(top: Block) -> None:
        open_ = [top]
        while open_:
            block = open_.pop()
            if id(block) in seen:
                continue
            seen.add(id(block))
            if block.tag in ("article", "main") and block.unlinked or id(block.parent) in inside:
                inside.add(id(block))
            text[id(block) in inside] += block.chars - block.link_chars
            for n, part in enumerate(block.parts):
                if isinstance(part, Block):
                    if not part.apart:
                        open_.append(part)
                    elif part.apart != SURELY:
                        heapq.heappush(waiting, (-part.unlinked, number[id(block)], n, part))

    def is_article(part: Block) -> bool:
        rest = text[True] if inside else text[False]
        sure = part.apart == MAYBE or part.holds and not inside
        asked = not inside or id(part.parent) in inside or part.holds - {"h1"}
        return bool(asked) and part.unlinked > (rest if sure else max(LEAST_CHARS, LEAST_TIMES * rest))

    show(root)
    while waiting:
        entry = heapq.heappop(waiting)
        found = entry[-1]
        if id(found) in seen:
            continue
        if not is_article(found):
            refused.append(entry)  # for good, as more text only comes in sight, unless an article does
            continue
        # Names that the article bears say nothing about others on its page.
        shown = named.pop(found.names, [found]) if found.apart == MAYBE else [found]
        for block in shown:
            block.apart = 0
        part, whole = found, found.unlinked
        while part is not None:  # with it, what it merely wraps
            part.apart = 0
            part = next((p for p in part.parts if isinstance(p, Block) and p.apart <= MAYBE and p.unlinked == whole), None)
        searched = bool(inside)
        for block in shown:
            if id(block.parent) in seen:
                show(block)
        if inside and not searched:
            for entry in refused:
                heapq.heappush(waiting, entry)
            refused = []


def _in_order(root: Block) -> list[Block]:
    """All blocks that may hold the article, each before its children."""
    out, open_ = [], [root]
    while open_:
        block = open_.pop()
        out.append(block)
        open_ += block.blocks()[::-1]
    return out


def _density(block: Block, body: Block) -> float:
    """Characters per tag, scaled down by the share of them in links."""
    chars, linked = block.chars, block.link_chars
    base = math.log(chars / max(1, chars - linked) * linked + body.link_chars / max(1, body.chars) * chars + math.e)
    unlinked = chars / max(1, linked) * block.tags / max(1, block.link_tags)
    return chars / block.tags * math.log(max(unlinked, 1.0)) / math.log(max(base, 1.1))  # without any link the base is 1


def main_text(page: str | None) -> str:
    """The article of a page: blocks in page order, one a line, white space inside a block made one space."""
    if not page:
        return ""
    root = parse(page)
    _keep_article(root)
    order = _in_order(root)
    for block in reversed(order):
        for child in block.blocks():
            block.chars += child.chars
            block.tags += child.tags
            block.link_chars += child.link_chars
            block.link_tags += child.link_tags
    density = {id(block): _density(block, root) for block in order}
    sums = {id(block): sum(density[id(child)] for child in block.blocks()) for block in order}
    best = max(order, key=lambda block: sums[id(block)])
    if not sums[id(best)]:
        best = root
    chosen = _within(best, ("article", "main")) or best
    path = [chosen]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    least = min(density[id(block)] for block in path)
    kept = {id(chosen)}
    if chosen.tag not in ("article", "main"):
        for block in path[1:]:
            kept.update(
                id(child) for child in block.blocks()
                if 2 * child.link_chars < child.chars and (density[id(child)] >= least or child.tag in HEADINGS or child.tag == "p")
            )
    lines: list[str] = []
    _write(root, kept, {id(block) for block in path}, chosen.tag not in ("article", "main"), lines)
    return "\n".join(lines)


def _write(root: Block, kept: set[int], path: set[int], loose: bool, lines: list[str]) -> None:
    """Texts of the kept blocks and all they hold.

    With ``loose``, text that stands directly on the path to them is kept as a paragraph there would be: unless half of it is links.
    """
    run: list[str] = []

    def end_block(inside: bool) -> None:
        text = " ".join("".join(run).split())
        if text and (inside or 2 * sum(_size(part) for part in run if isinstance(part, Linked)) < sum(map(_size, run))):
            lines.append(text)
        run.clear()

    open_ = [(iter(root.parts), id(root) in kept)]
    while open_:
        parts, inside = open_[-1]
        part = next(parts, None)
        if part is None:
            end_block(inside)
            open_.pop()
        elif isinstance(part, str):
            if inside or loose:
                run.append(part)
        else:
            end_block(inside)
            if not part.apart and (inside or id(part) in kept or id(part) in path):
                open_.append((iter(part.parts), inside or id(part) in kept))


def extract_pages(pages: DataFrame, key: str = "page_id", carry: tuple = ("url",), page: str = "html") -> DataFrame:
    """The key, ``carry`` columns, text and n_chars (its characters) of every page's article.

    Null, empty and text-free pages give an empty text. Repeated rows each give a row.
    """

    def run(part: pa.RecordBatch) -> dict:
        texts = [main_text(source) for source in part[page].to_pylist()]
        return {"text": texts, "n_chars": [len(text) for text in texts]}

    return add_columns(pages, "text string, n_chars long", run, page, (key, *carry))
