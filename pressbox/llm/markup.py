"""Tokenize possibly malformed HTML into a well-nested stream of block tags and text.

Each token is an opening element's label, CLOSE, or TEXT (a placeholder for the page's next text
block). Inline tags, non-rendered content and elements without text produce no tokens.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from itertools import filterfalse

CLOSE, TEXT = "/", "#"

_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre search section summary table tbody td tfoot th thead tr ul".split()
)
_NON_TEXT_TAGS = (
    "audio button canvas iframe noscript object script select style svg template textarea "
    "title video"
).split()
# Start tag -> (open tags that it implicitly closes, boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)"""
    r"|<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)",
    re.DOTALL,
)
_END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*+>?", re.IGNORECASE) for name in _NON_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Names such as `has-sidebar` or `tag-social` describe a state or topic, not the element's purpose.
_STATE_NAME_PATTERN = re.compile(
    r"(?:category|has|no|tag|with|without)[-_].*|.*-(?:closed|disabled|enabled|open)"
)
# Keywords that exclude an inline element from its block's text.
_HIDDEN_OR_AD_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement hidden sponsored".split()
)
_HIDDEN_OR_AD_HINT_PATTERN = re.compile(
    r"(?<![a-z])ad|hidden|none|sponsored", re.IGNORECASE
)
_SUPPRESSIBLE_INLINE_TAGS = frozenset("a b em font i ins small span strong".split())
_NAME_PART_PATTERN = re.compile(r"(?:[A-Z]?[a-z]++|[A-Z]+)(?:\d\d?(?!\d))?")


@dataclass
class Page:
    """A tokenized HTML page.

    `texts` and `link_chars` (the number of characters inside links) have one entry per TEXT token.
    """

    tokens: list[str] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)


def read_page(html: str) -> Page:
    """Parse HTML into a Page, decoding character references and normalizing whitespace."""
    builder = _PageBuilder()
    position = 0
    unclosed_tags = set()
    while match := _MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            builder.add_text(html[position : match.start()])
        position = match.end()
        is_end_tag = match[1]
        name = (match[2] or "").lower()
        attributes = match[3]
        if is_end_tag:
            builder.end(name)
        elif name not in _END_TAG_PATTERNS:
            builder.start(name, attributes)
        elif not attributes.endswith("/") and name not in unclosed_tags:
            if end_match := _END_TAG_PATTERNS[name].search(html, position):
                position = end_match.end()
            elif name in ("script", "style"):
                position = len(html)
            else:
                unclosed_tags.add(name)
    builder.add_text(html[position:])
    return builder.finish()


def get_headline_path(tokens: list[str]) -> tuple[str, ...]:
    """Return the labels of the last `h1`'s ancestors, or an empty tuple if there is no `h1`."""
    stack, path = [], ()
    for token in tokens:
        if token == CLOSE:
            stack.pop()
        elif token != TEXT:
            path = tuple(stack) if token.partition(".")[0] == "h1" else path
            stack.append(token)
    return path


def _build_label(name: str, attributes: str) -> str:
    """Build a dot-separated label from the tag name and the words in its class, id and role.

    Short numeric suffixes (`col2`) are part of the template and are kept. Page-specific numbers
    (`post-1234`) are dropped.
    """
    values = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(values.get(key, "") for key in ("class", "id", "role")).split()
    structural_names = " ".join(filterfalse(_STATE_NAME_PATTERN.fullmatch, names))
    words = {word.lower() for word in _NAME_PART_PATTERN.findall(structural_names)}
    is_hidden = "hidden" in values or values.get("aria-hidden") == "true"
    if is_hidden or _HIDDEN_STYLE_PATTERN.search(values.get("style", "")):
        words.add("hidden")
    return ".".join([name, *sorted(words)])


def _is_hidden_or_ad(name: str, attributes: str) -> bool:
    """Return whether an inline element is hidden or an ad.

    If left unclosed, such an element ends with its enclosing block.
    """
    if (
        name not in _SUPPRESSIBLE_INLINE_TAGS
        or attributes.endswith("/")
        or not _HIDDEN_OR_AD_HINT_PATTERN.search(attributes)
    ):
        return False
    return not _HIDDEN_OR_AD_WORDS.isdisjoint(_build_label(name, attributes).split("."))


class _PageBuilder:
    def __init__(self) -> None:
        self._page = Page()
        self._open: list[str] = []
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._in_link, self._link_chars = False, 0
        self._muted: list[str] = []

    def add_text(self, raw_text: str) -> None:
        if self._muted:
            return
        self._pieces.append(text := unescape(raw_text))
        if self._in_link:
            self._link_chars += len(text.strip())

    def start(self, name: str, attributes: str) -> None:
        if (
            name == self._muted[0]
            if self._muted
            else _is_hidden_or_ad(name, attributes)
        ):
            self._muted.append(name)
        if name == "a":
            self._in_link = "href" in attributes.lower()
        elif name in ("br", "hr"):
            self._end_text()
        elif name in _BLOCK_TAGS:
            self._end_text()
            if self._open and self._open[-1] == "p":
                self._close(1)
            if name in _IMPLIED_END_TAGS:
                self._close(self._levels_up_to(*_IMPLIED_END_TAGS[name]))
            self._depths[name].append(len(self._open))
            self._open.append(name)
            self._page.tokens.append(
                _build_label(name, attributes) if attributes else name
            )

    def end(self, name: str) -> None:
        if self._muted and name == self._muted[0]:
            self._muted.pop()
        if name == "a":
            self._in_link = False
        elif name in _BLOCK_TAGS or name == "br":
            self._end_text()
            self._close(self._levels_up_to({name}, set()))

    def finish(self) -> Page:
        self._end_text()
        self._close(len(self._open))
        return self._page

    def _levels_up_to(self, targets: set[str], boundaries: set[str]) -> int:
        depth = max(
            (
                depths[-1]
                for name in targets | boundaries
                if (depths := self._depths[name])
            ),
            default=-1,
        )
        return (
            len(self._open) - depth
            if depth >= 0 and self._open[depth] in targets
            else 0
        )

    def _end_text(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._page.tokens.append(TEXT)
            self._page.texts.append(text)
            self._page.link_chars.append(min(self._link_chars, len(text)))
        self._pieces, self._link_chars = [], 0

    def _close(self, levels: int) -> None:
        tokens = self._page.tokens
        for _ in range(levels):
            self._in_link, self._muted = False, []
            if tokens[-1] in (CLOSE, TEXT):
                tokens.append(CLOSE)
            else:
                tokens.pop()
            self._depths[self._open.pop()].pop()
