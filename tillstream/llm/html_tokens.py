"""Tokenize an HTML page into block-level tags and the text between them.

A token identifies both content and structural role: identical tags or text under different paths
from the root are different tokens. Unclosed and unmatched tags are repaired, so tags always balance.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import xxhash

ROOT = 0

# Elements that split text into blocks: prose elements and the containers that group them.
FLOW_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd blockquote pre address figure figcaption "
    "table caption thead tbody tfoot tr th details summary".split()
)
_BLOCK_TAGS = FLOW_TAGS | frozenset(
    "main article section div center td header footer nav aside menu form fieldset dialog".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_OUTER_TAGS = frozenset(["html", "head", "body"])

# The open elements that each start tag implicitly closes.
_CELLS = ("td", "th")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("tr", *_CELLS),
}
_IMPLIED_END_TAGS |= dict.fromkeys(_CELLS, _CELLS)

# Tags, and words in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "header footer nav aside menu form dialog button label select noscript template svg canvas "
    "audio video object".split()
)
_BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar search "
    "header masthead footer contentinfo sidebar side aside complementary widget related "
    "recommended share sharing social notice cookie cookies consent gdpr popup modal dialog "
    "newsletter subscribe signup login ad ads advert adverts advertisement advertising banner "
    "promo sponsor sponsored comment comments reply replies discussion".split()
)

# On an ancestor of the headline, these markers describe the overall page layout, not boilerplate.
_LAYOUT_MARKERS = frozenset(["form", "sidebar", "side"])

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))|[!?][^>]*+>?"
    rf"|(script|style|title|textarea|iframe)(?=[\s/>]){_ATTRIBUTES}.*?(?:</\1\b[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_TITLE = re.compile(r"<title[^<>]*+>([^<]*)", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SERIAL_NUMBER = re.compile(r"[-_]\d+|\d{3,}")
# Modifiers such as "has-sidebar" or "tag-cookies" do not identify the element's own purpose.
_MODIFIER = re.compile(r"\b(?:has|with|no|and|tag|category)[-_]\S*")


@dataclass(eq=False, slots=True)
class Element:
    """A block element. ``role`` is its start token, and ``~role`` its end token."""

    tag: str
    role: int
    parent: "Element | None"
    is_named: bool


class Block(NamedTuple):
    """A text block and its containing element, with entities decoded and whitespace collapsed."""

    element: Element
    token: int
    text: str
    link_chars: int


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    furniture: frozenset[str]
    in_link: bool


class Page:
    """A parsed HTML page with its token ``sequence``, ``elements`` and text ``blocks``.

    Scripts, styles and text marked up as boilerplate are excluded.
    """

    def __init__(self, html: str):
        self.elements = [Element("html", ROOT, None, False)]
        self.blocks: list[Block] = []
        self.sequence = [ROOT]
        self._stack = [_OpenElement("html", self.elements[0], frozenset(), False)]
        self._open_tags = Counter()
        self._pieces, self._link_chars = [], 0
        self._title = (
            _normalize_text(title[1]) if (title := _TITLE.search(html)) else ""
        )

        parts = _MARKUP.split(html.removeprefix("\ufeff"))
        self._text(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag and (tag := tag.lower()) not in _OUTER_TAGS:
                if slash:
                    self._end(tag)
                else:
                    self._start(tag, attributes, text)
            if text:
                self._text(text)
        while self._stack:
            self._pop()

    def is_titled(self, text: str) -> bool:
        """Check if ``text`` matches over a third of the title, which often includes the site name."""
        return 3 * len(text) > len(self._title) and text in self._title

    def _start(self, tag: str, attributes: str, next_text: str) -> None:
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes[-1:] == "/"
        ):
            if tag in ("br", "hr"):
                self._flush()
            return
        name, markers = (
            _parse_attributes(attributes) if attributes else ("", frozenset())
        )
        if tag in _BLOCK_TAGS:
            self._flush()
            while (
                open_tag := self._stack[-1].element.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(open_tag)
        if tag == "h1" and self._stack[-1].furniture <= _LAYOUT_MARKERS:
            self._unmark_open_elements()
        _, element, boilerplate, in_link = self._stack[-1]
        if tag in _BLOCK_TAGS:
            element = Element(
                tag, _hash_token(f"<{tag} {name}", element.role), element, bool(name)
            )
            self.elements.append(element)
            self.sequence.append(element.role)
        boilerplate |= markers | {tag} if tag in _BOILERPLATE_TAGS else markers
        is_headline = (
            tag in ("h1", "h2") and boilerplate == {"header"} and self._heads(next_text)
        )
        # Some frameworks wrap the whole page in one form.
        if (
            tag == "main"
            or is_headline
            or (tag == "article" and boilerplate == {"form"})
        ):
            boilerplate = frozenset()
        self._stack.append(
            _OpenElement(tag, element, boilerplate, in_link or tag == "a")
        )
        self._open_tags[tag] += 1

    def _heads(self, heading: str) -> bool:
        """Check if a heading inside a header belongs to the content rather than the site header."""
        in_content = self._open_tags["article"] or self._open_tags["main"]
        return bool(in_content) or self.is_titled(_normalize_text(heading))

    def _unmark_open_elements(self) -> None:
        depth = -1
        while self._stack[depth].furniture:
            self._stack[depth] = self._stack[depth]._replace(furniture=frozenset())
            depth -= 1

    def _end(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag == "p":
            self._flush()

    def _pop(self) -> str:
        tag, element, *_ = self._stack[-1]
        if tag == element.tag:
            self._flush()
            self.sequence.append(~element.role)
        self._stack.pop()
        self._open_tags[tag] -= 1
        return tag

    def _text(self, text: str) -> None:
        if not self._stack[-1].furniture:
            self._pieces.append(_decode_entities(text) if "&" in text else text)
            self._link_chars += self._stack[-1].in_link * len(self._pieces[-1])

    def _flush(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element = self._stack[-1].element
            token = _hash_token(f" {text}", element.role)
            self.blocks.append(
                Block(element, token, text, min(self._link_chars, len(text)))
            )
            self.sequence.append(token)
        self._pieces, self._link_chars = [], 0


def _parse_attributes(attributes: str) -> tuple[str, frozenset[str]]:
    """Return the element's name, without serial numbers, and its boilerplate markers."""
    values = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values[key] for key in ("class", "id", "role") if key in values)
    name = (
        " ".join(_SERIAL_NUMBER.sub("", _MODIFIER.sub("", names)).split())
        if names
        else ""
    )
    markers = _BOILERPLATE_WORDS.intersection(map(str.lower, _WORD.findall(name)))
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        markers |= {"hidden"}
    return name, markers


def _normalize_text(text: str) -> str:
    return " ".join(_decode_entities(text).split())


def _decode_entities(text: str) -> str:
    # ``unescape`` fails on entities with thousands of digits. Truncate them to eight digits, which
    # is already outside the Unicode range.
    return unescape(
        re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text) if "&#" in text else text
    )


def _hash_token(token_text: str, parent_role: int) -> int:
    return xxhash.xxh64_intdigest(token_text.encode(), parent_role) >> 1
