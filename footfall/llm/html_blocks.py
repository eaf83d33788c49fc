"""Extract a page's visible text as leaf blocks in a single pass, tolerating malformed HTML."""

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

# HTML element groups: those that delimit a text block, those without an end tag, and those whose
# content is never rendered as text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote br button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu
    nav ol p pre search section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = (
    "iframe noembed noframes noscript script select style svg template textarea title"
)

# Maps a start tag to (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}

_REFERENCE_TAGS = frozenset(("a", "area", "base", "img", "link", "meta"))
_ROOT_TAGS = frozenset(("html", "head", "body"))
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?", re.I)
    for tag in NON_RENDERED_TAGS.split()
}
_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
           | !-- (?: -?> | .*? (?:--!?>|\Z) )
           | [!?/] [^>]*+ >? )""",
    re.S | re.X,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Modifier classes such as "has-sidebar" describe an element's context, not the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*"
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element.

    ``path`` holds the selectors of the element and its ancestors: their tags, plus dot-prefixed
    words from attributes such as ``class`` and ``id``.
    """

    tag: str
    parent: "Element | None"
    depth: int
    block_depth: int
    path: frozenset[str]
    n_chars: int = 0


class Leaf(NamedTuple):
    """A text block. ``element`` contains its longest text run, and ``block`` contains all of it."""

    text: str
    element: Element
    block: Element
    link_share: float


@dataclass
class Page:
    """A parsed page. ``references`` holds ``(tag, raw attributes)`` of links, images and metas."""

    leaves: list[Leaf] = field(default_factory=list)
    title: str | None = None
    references: list[tuple[str, str]] = field(default_factory=list)


def unescape(text: str) -> str:
    """Decode character references. Numeric ones too long for Python to parse become U+FFFD."""
    if "&" not in text:
        return text
    return html.unescape(re.sub(r"&#\d{4000,};?", "\ufffd", text))


def _collapse_whitespace(text: str) -> str:
    return " ".join(text.split())


def parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attribute string, keeping the first occurrence of a duplicate attribute."""
    matches = reversed(_ATTRIBUTE.findall(source))
    return {name.lower(): unescape("".join(value)) for name, *value in matches}


@lru_cache(maxsize=4096)
def _element_selectors(tag: str, source: str) -> frozenset[str]:
    attributes = parse_attributes(source)
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    if "hidden" in attributes or "display:none" in attributes.get("style", "").replace(
        " ", ""
    ):
        names += " hidden"
    words = _NAME_PART.findall(_MODIFIER_CLASS_PATTERN.sub("", names))
    return frozenset([tag, *(f".{word.lower()}" for word in words)])


class _PageParser:
    # Stop adding attribute words at this path size, so deep nesting takes linear time and memory.
    _LONGEST_PATH = 256

    def __init__(self) -> None:
        self.page = Page()
        self._open = [Element("", None, 0, 0, frozenset())]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        self._runs: list[tuple[str, Element]] = []

    def text(self, run: str) -> None:
        self._runs.append((run, self._open[-1]))

    def start(self, tag: str, source: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self._end_leaf()
            if self._open[self._open[-1].block_depth].tag == "p" and tag not in (
                "br",
                "button",
            ):
                self.end("p")
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            scope_depth = max(
                (self._depths[other_tag][-1] for other_tag in scope_tags), default=0
            )
            for other_tag in tags_to_close:
                if self._depths[other_tag][-1] > scope_depth:
                    self.end(other_tag)
        if tag in VOID_TAGS or tag in _ROOT_TAGS:
            return
        parent, depth = self._open[-1], len(self._open)
        selectors = _element_selectors(
            tag, source if len(parent.path) < self._LONGEST_PATH else ""
        )
        reuse_parent_path = (
            selectors <= parent.path or len(parent.path) > 2 * self._LONGEST_PATH
        )
        path = parent.path if reuse_parent_path else parent.path | selectors
        block_depth = depth if is_block else parent.block_depth
        self._open.append(Element(tag, parent, depth, block_depth, path))
        self._depths[tag].append(depth)

    def end(self, tag: str) -> None:
        """Handle an end tag, ignoring unmatched tags and inline tags that would close a block."""
        depth = self._depths[tag][-1]
        if tag in BLOCK_TAGS:
            if depth or tag in ("p", "br"):
                self._end_leaf()
        elif depth <= self._open[-1].block_depth:
            return
        if depth:
            self._close_to(depth)

    def finish(self) -> Page:
        self._end_leaf()
        self._close_to(1)
        return self.page

    def _close_to(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            element.parent.n_chars += element.n_chars
            self._depths[element.tag].pop()

    def _end_leaf(self) -> None:
        runs, self._runs = self._runs, []
        if runs and (text := _collapse_whitespace("".join(run for run, _ in runs))):
            sizes = [len(run.strip()) for run, _ in runs]
            link_chars = sum(
                n for n, (_, el) in zip(sizes, runs, strict=True) if "a" in el.path
            )
            block = self._open[self._open[-1].block_depth]
            block.n_chars += sum(sizes) - link_chars
            element = runs[sizes.index(max(sizes))][1]
            self.page.leaves.append(Leaf(text, element, block, link_chars / sum(sizes)))


def _tokenize_html(source: str, page: Page) -> Iterator[tuple[str, str, str, bool]]:
    """Yield ``(preceding text, name, attributes, is_end)`` per tag; other markup has an empty name.

    Non-rendered content is skipped. The title and references are recorded on ``page``.
    """
    pos = int(source.startswith("\ufeff"))
    while markup := _MARKUP.search(source, pos):
        is_end, tag, attributes = markup.groups("")
        text = source[pos : markup.start()]
        tag = tag.lower()
        pos = markup.end()
        if tag in _END_TAG_PATTERNS:
            if not is_end and not attributes.endswith("/"):
                end_match = _END_TAG_PATTERNS[tag].search(source, pos)
                if end_match and tag == "title" and page.title is None:
                    page.title = _collapse_whitespace(
                        unescape(source[pos : end_match.start()])
                    )
                pos = end_match.end() if end_match else len(source)
            tag = ""
        elif tag in _REFERENCE_TAGS and not is_end:
            page.references.append((tag, attributes))
        yield text and unescape(text), tag, attributes, bool(is_end)
    yield unescape(source[pos:]), "", "", False


def read_page(source: str) -> Page:
    """Parse a page into leaves, decoding character references and collapsing whitespace."""
    parser = _PageParser()
    for text, tag, attributes, is_end in _tokenize_html(source, parser.page):
        if text:
            parser.text(text)
        if tag and is_end:
            parser.end(tag)
        elif tag:
            parser.start(tag, attributes)
    return parser.finish()


def skim_page(source: str) -> tuple[Page, str]:
    """Return a page without leaves and its full text, one block per line. No tree is built."""
    page, lines, runs = Page(), [], []
    for text, tag, _, _ in _tokenize_html(source, page):
        if text:
            runs.append(text)
        if runs and tag in BLOCK_TAGS:
            lines.append("".join(runs))
            runs = []
    return page, "\n".join(
        filter(None, map(_collapse_whitespace, [*lines, "".join(runs)]))
    )
