"""Parse HTML into leaf text blocks with their tag paths. Malformed markup is tolerated."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

# Block-level elements delimit text blocks; void elements have no content.
_BLOCK_TAGS = """address article aside blockquote body button caption center dd details dialog div
    dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header label legend li main menu
    nav ol option p pre section select summary table tbody td tfoot th thead tr ul""".split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Keywords in tags, classes, ids and roles that commonly identify each page section.
PART_NAMES = {
    "article": "article main content post entry story".split(),
    "menu": "nav menu navbar navigation breadcrumb breadcrumbs pagination links tags".split(),
    "header": "header masthead topbar banner logo".split(),
    "footer": "footer foot bottom copyright legal contentinfo".split(),
    "sidebar": "aside sidebar side related widget popular trending teaser complementary".split(),
    "notice": "dialog notice cookie cookies consent gdpr alert popup modal disclaimer".split(),
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo share social".split(),
    "form": "form search newsletter subscribe signup login".split(),
    "comments": "comments comment commentlist reply replies responses discussion".split(),
}
PATH_NAMES = sorted(
    {*_BLOCK_TAGS, *(name for names in PART_NAMES.values() for name in names)}
)

_PATH_NAME_BITS = {name: 1 << bit for bit, name in enumerate(PATH_NAMES)}
_BREAK_TAGS = frozenset([*_BLOCK_TAGS, "br", "hr"])
_KEEP_PARAGRAPH_OPEN = frozenset(["br", "button", "label", "option", "select"])
# Maps a start tag to the elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    r"|(script|style|title|textarea|noscript|template|svg|iframe)(?![^\s/>])"
    rf"{_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
# Python rejects integers with thousands of digits; eight digits already exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def path_mask(names: Iterable[str]) -> int:
    """Encode names as a bitmask over ``PATH_NAMES``, ignoring unknown names."""
    return sum({_PATH_NAME_BITS.get(name, 0) for name in names})


_PART_MASK = path_mask(name for names in PART_NAMES.values() for name in names)


@dataclass(slots=True)
class Element:
    """An HTML element with name bitmasks for its full path and its nearest named section."""

    tag: str
    parent: "Element | None" = None
    box: "Element | None" = None
    depth: int = 0
    path: int = 0
    part: int = 0
    in_link: bool = False


@dataclass(slots=True)
class Block:
    """Text between two block boundaries, with the nesting levels closed and opened before it."""

    text: str
    element: Element
    link_share: float
    closed: int
    opened: int


@lru_cache(maxsize=4096)
def _element_mask(tag: str, naming: tuple[str, ...]) -> int:
    # Classes on <html> and <body> describe the page layout (e.g. "has-sidebar"), not a section.
    words = (
        [] if tag in ("html", "body") else _NAME_WORD_PATTERN.findall(" ".join(naming))
    )
    return path_mask([tag, *map(str.lower, words)])


class _BlockParser:
    """Tracks open elements and buffers text until the end of each block."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._current = Element("")
        self._open: Counter[str] = Counter()
        self._pieces: list[tuple[str, Element]] = []
        self._last_depth = self._lowest_depth = 0

    def text(self, text: str) -> None:
        decoded = (
            unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)) if "&" in text else text
        )
        self._pieces.append((decoded, self._current))

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BREAK_TAGS:
            self.end_block()
            tags_to_close = (
                ()
                if tag in _KEEP_PARAGRAPH_OPEN
                else ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            )
            while (
                container := self._current.box or self._current
            ).tag in tags_to_close:
                self._close(container.tag)
        if tag not in _VOID_TAGS:
            parent = self._current
            name_mask = _element_mask(
                tag, tuple(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
            )
            is_inline = tag not in _BREAK_TAGS
            self._current = Element(
                tag,
                parent=parent,
                box=(parent.box or parent) if is_inline else None,
                depth=parent.depth + (not is_inline),
                path=parent.path | name_mask,
                part=name_mask & _PART_MASK or parent.part,
                in_link=parent.in_link or tag == "a",
            )
            self._open[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BREAK_TAGS:
            self.end_block()
        if self._open[tag]:
            self._close(tag)

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, self._current = self._current.tag, self._current.parent
            self._open[closed_tag] -= 1
        self._lowest_depth = min(self._lowest_depth, self._current.depth)

    def end_block(self) -> None:
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        raw_text = "".join([fragment for fragment, _ in fragments])
        if text := " ".join(raw_text.split()):
            text_elements = [
                element
                for fragment, element in fragments
                if fragment and not fragment.isspace()
            ]
            element = min(text_elements, key=lambda element: element.path)
            link_chars = sum(
                [len(fragment) for fragment, element in fragments if element.in_link]
            )
            levels_closed = self._last_depth - self._lowest_depth
            levels_opened = element.depth - self._lowest_depth
            self.blocks.append(
                Block(
                    text,
                    element,
                    link_chars / len(raw_text),
                    levels_closed,
                    levels_opened,
                )
            )
            self._last_depth = self._lowest_depth = element.depth


def parse_blocks(html: str) -> list[Block]:
    """Return a page's blocks in order, with character references decoded and whitespace collapsed.

    Comments, scripts, styles and other content that browsers do not render as text are skipped.
    """
    parser, offset = _BlockParser(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > offset:
            parser.text(html[offset : match.start()])
        offset = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.text(html[offset:])
    parser.end_block()
    return parser.blocks
