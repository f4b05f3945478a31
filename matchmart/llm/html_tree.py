"""Parse possibly malformed HTML into a tree of block elements and their text blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from enum import Enum, auto
from functools import lru_cache
from html import unescape
from typing import NamedTuple


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Element categories from the HTML standard.
HEADINGS = _name_set("h1 h2 h3 h4 h5 h6")
CONTAINER_TAGS = _name_set("body div section article main td center form")
BOILERPLATE_TAGS = _name_set("nav aside footer menu dialog")
BLOCK_TAGS = (HEADINGS | CONTAINER_TAGS | BOILERPLATE_TAGS) | _name_set(
    """header p ul ol li dl dt dd pre blockquote address figure figcaption table caption thead
    tbody tfoot tr th details summary fieldset legend hgroup"""
)
VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
NON_TEXT_TAGS = _name_set(
    "button select datalist svg canvas object video audio template rt rp"
)
RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe|noembed|noframes"
# Open block elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": _name_set("li"),
    "tr": _name_set("td th tr"),
    **dict.fromkeys(("dt", "dd"), _name_set("dt dd")),
    **dict.fromkeys(("td", "th"), _name_set("td th")),
    **dict.fromkeys((*HEADINGS, "p"), HEADINGS),
}

# Keywords in class, id and role attributes that indicate non-article content.
ADVERT_WORDS = _name_set(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo"
)
SIDEBAR_WORDS = _name_set("sidebar side aside")
BOILERPLATE_WORDS = (ADVERT_WORDS | SIDEBAR_WORDS) | _name_set(
    """nav navbar navigation menu menubar toolbar breadcrumb breadcrumbs pagination pager footer
    foot contentinfo copyright complementary related recommended share sharing social banner cookie
    cookies consent gdpr notice alert popup modal dialog newsletter subscribe signup login search
    comment comments reply replies respond disqus"""
)
HEADER_WORDS = _name_set("header masthead topbar")

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | !\[CDATA\[.*?(?:\]\]>|\Z)
      | (?P<raw>{RAW_TEXT_TAGS})(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</(?P=raw)(?![\w-])[^>]*>?|\Z)
      | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)
      | [!?/][^>]*>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-social" don't describe the element's own role.
_MODIFIER_CLASS = re.compile(
    r"(?:has|with|no|is|tag|category|author|topic|status|lang)[-_]"
)
_TOKEN_WITH_DIGIT = re.compile(r"[a-z0-9]*[0-9][a-z0-9]*")
# A numeric character reference with more digits than any valid code point.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_MAX_CLASS_LENGTH = 100


class Role(Enum):
    CONTENT = auto()
    HEADER = auto()
    # Possible boilerplate based on its name alone; an article wrapper may have such a name too.
    SUSPECT = auto()
    # Possible boilerplate that often wraps the whole page: a plain form or a sidebar layout.
    FRAME = auto()
    FURNITURE = auto()


@dataclass(slots=True, eq=False)
class Element:
    """A block element. ``step`` is its tag and classes, excluding page-specific parts."""

    tag: str
    step: str
    role: Role
    parent: Element | None


class Block(NamedTuple):
    element: Element
    text: str
    link_chars: int


@dataclass
class Tree:
    """A page's elements and text blocks, both in document order. The first element is the body."""

    elements: list[Element]
    blocks: list[Block] = field(default_factory=list)


def _classify_role(tag: str, attr_values: dict[str, str], classes: list[str]) -> Role:
    is_hidden = "hidden" in attr_values or _INVISIBLE.search(
        attr_values.get("style", "")
    )
    if is_hidden or tag in BOILERPLATE_TAGS or tag in NON_TEXT_TAGS:
        return Role.FURNITURE
    if tag in HEADINGS:
        return Role.CONTENT
    names = " ".join([*classes, attr_values.get("id", ""), attr_values.get("role", "")])
    words = set(map(str.lower, _NAME_WORD.findall(names)))
    if tag not in BLOCK_TAGS:
        return Role.FURNITURE if words & ADVERT_WORDS else Role.CONTENT
    if tag == "header" or words & HEADER_WORDS:
        return Role.FURNITURE if words & BOILERPLATE_WORDS else Role.HEADER
    if (words - SIDEBAR_WORDS) & BOILERPLATE_WORDS:
        return Role.SUSPECT
    return Role.FRAME if tag == "form" or words & SIDEBAR_WORDS else Role.CONTENT


@lru_cache(maxsize=1024)
def _get_step_and_role(tag: str, attributes: str) -> tuple[str, Role]:
    """Return an element's path step and role."""
    attr_values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    classes = [
        name
        for name in attr_values.get("class", "").split()
        if len(name) <= _MAX_CLASS_LENGTH and not _MODIFIER_CLASS.match(name)
    ]
    normalized_classes = sorted(
        {_TOKEN_WITH_DIGIT.sub("*", name.lower()) for name in classes}
    )
    return ".".join([tag, *normalized_classes]), _classify_role(
        tag, attr_values, classes
    )


class _OpenElement(NamedTuple):
    """An open element, its nearest block element (possibly itself) and that block's stack depth."""

    tag: str
    block: Element
    block_depth: int
    muted: bool
    linked: bool


class _TreeBuilder:
    def __init__(self) -> None:
        body = Element("body", "body", Role.CONTENT, None)
        self.tree = Tree([body])
        self._open = [_OpenElement("body", body, 0, False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def text(self, text: str) -> None:
        if not (current := self._open[-1]).muted:
            if "&" in text:
                text = unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
            self._parts.append(text)
            self._link_chars += current.linked and len(text.strip())
            self._after_break &= text.isspace()

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                link_chars = min(self._link_chars, len(text))
                self.tree.blocks.append(Block(self._open[-1].block, text, link_chars))
            self._parts, self._link_chars, self._after_break = [], 0, False

    def void(self, tag: str) -> None:
        """Treat one ``<br>`` as whitespace; end the block on two in a row or on ``<hr>``."""
        if tag == "hr" or (tag == "br" and self._after_break):
            self.end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True

    def start(self, tag: str, attributes: str) -> None:
        step, role = _get_step_and_role(tag, attributes)
        if tag in BLOCK_TAGS:
            self.end_block()
            tags_to_close = IMPLIED_END_TAGS.get(tag, ())
            while (
                current := self._open[-1]
            ).block.tag == "p" or current.block.tag in tags_to_close:
                self._close(current.block_depth)
            element = Element(tag, step, role, current.block)
            self.tree.elements.append(element)
            open_element = _OpenElement(
                tag, element, len(self._open), current.muted, current.linked
            )
        else:
            _, block, depth, skip_text, in_link = self._open[-1]
            in_link = in_link or (tag == "a" and "href" in attributes.lower())
            skip_text = skip_text or (
                role is Role.FURNITURE and not attributes.endswith("/")
            )
            open_element = _OpenElement(tag, block, depth, skip_text, in_link)
        self._depths[tag].append(len(self._open))
        self._open.append(open_element)

    def end(self, tag: str) -> None:
        """Handle an end tag. Unmatched tags are ignored, and inline tags cannot close a block."""
        if depths := self._depths[tag]:
            if tag in BLOCK_TAGS:
                self.end_block()
            if (
                tag in BLOCK_TAGS
                or tag in NON_TEXT_TAGS
                or depths[-1] > self._open[-1].block_depth
            ):
                self._close(depths[-1])

    def _close(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()


def parse_html(html: str) -> Tree:
    """Parse any string into a tree in linear time. Character references are decoded once."""
    builder = _TreeBuilder()
    position = int(html.startswith("\ufeff"))
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            builder.text(html[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag in ("", "html", "head", "body"):
            continue
        if tag in VOID_TAGS:
            builder.void(tag)
        elif markup["end"]:
            builder.end(tag)
        else:
            builder.start(tag, markup["attributes"])
    builder.text(html[position:])
    builder.end_block()
    return builder.tree
