"""Split an HTML page into blocks of visible text, each annotated with features from its markup."""

import html
import re
import zlib
from collections import Counter
from enum import IntEnum
from typing import NamedTuple

# Element categories from the HTML standard: elements whose content is not page text, void elements (no end tag),
# inline elements, and elements that are implicitly closed by the next start tag of the same name.
SKIPPED_ELEMENTS_PATTERN = (
    "script|style|title|textarea|noscript|template|iframe|svg|select"
)
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_ELEMENTS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
AUTO_CLOSED_ELEMENTS = frozenset("dd dt li option td th tr".split())

# Tag names, and keywords in a class, id or role, that mark the boilerplate around an article.
BOILERPLATE_ELEMENTS = frozenset("aside button dialog footer menu nav".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies foot footer gdpr masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe "
    "widget".split()
)
# A name such as "has-sidebar" or "tag-cookies" describes the page, not the element.
MODIFIER_CLASS = re.compile(
    r"(?<!\S)(?:\S*[-_])?(?:category|has|no|tag|with|without)[-_]\S*"
)

TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <({SKIPPED_ELEMENTS_PATTERN})(?=[\s>])[^<>]*+(?<!/)>.*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/<>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^<>])*+)(?:>|\Z)
    | <[!?][^<>]*+>""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Python raises an error on integers with thousands of digits, and a number this long is outside the Unicode range.
OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Zone(IntEnum):
    """The page region of a block, inferred from the markup. `FURNITURE` means boilerplate."""

    UNMARKED = 0
    MAIN = 1
    ARTICLE = 2
    FURNITURE = 3


class Block(NamedTuple):
    """A block of text and its markup features.

    `slot` is a hash of the DOM path: the tag names and classes of the enclosing elements. `links` is the link
    density. `kinship` is the number of ancestor elements shared with the previous block.
    """

    text: str
    slot: int
    zone: int
    links: float
    is_title: bool
    kinship: int


class _Element(NamedTuple):
    name: str
    slot: int
    zone: int
    # Some sites wrap the whole page in a form or a layout-named element. A nested article can override that zone.
    overrulable: bool
    in_link: bool
    in_title: bool


def extract_text_blocks(page: str) -> list[Block]:
    """Return the page's non-empty text blocks in order, with character references decoded and whitespace collapsed.

    Malformed HTML is tolerated: unmatched end tags are ignored, and unclosed elements end with their parent.
    """
    parser = _BlockParser()
    position = 0
    for token in TOKEN.finditer(page):
        if token.start() > position:
            parser.add_text(page[position : token.start()])
        position = token.end()
        _, is_end_tag, tag, attribute_text = token.groups()
        if is_end_tag:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attribute_text)
    parser.add_text(page[position:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack = [_Element("", 0, Zone.UNMARKED, True, False, False)]
        self._open: Counter[str] = Counter()
        self._pieces: list[tuple[str, _Element]] = []
        self._kinship = 0

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(OVERLONG_REFERENCE.sub("�", text))
        self._pieces.append((text, self._stack[-1]))

    def open(self, tag: str, attribute_text: str) -> None:
        if tag not in INLINE_ELEMENTS:
            self.end_block()
            if tag not in VOID_ELEMENTS and self._open["p"]:
                self.close("p")
        if tag == self._stack[-1].name and (tag in AUTO_CLOSED_ELEMENTS or tag == "a"):
            self.close(tag)
        if tag not in VOID_ELEMENTS and not (
            attribute_text.endswith("/") and tag != "a"
        ):
            self._stack.append(_child(self._stack[-1], tag, attribute_text))
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag not in INLINE_ELEMENTS:
            self.end_block()
        while self._open[tag]:
            closed_tag = self._stack.pop().name
            self._open[closed_tag] -= 1
            self._kinship = min(self._kinship, len(self._stack))
            if closed_tag == tag:
                break

    def end_block(self) -> None:
        if not self._pieces:
            return
        # Strip inline boilerplate, such as a hidden span, from the surrounding text.
        fragments = [
            fragment for fragment in self._pieces if fragment[1].zone != Zone.FURNITURE
        ] or self._pieces
        self._pieces = []
        if text := " ".join("".join([fragment for fragment, _ in fragments]).split()):
            first = fragments[0][1]
            link_chars = sum(
                [len(fragment) for fragment, element in fragments if element.in_link]
            )
            link_density = min(link_chars / len(text), 1.0)
            self.blocks.append(
                Block(
                    text,
                    first.slot,
                    first.zone,
                    link_density,
                    first.in_title,
                    self._kinship,
                )
            )
            self._kinship = len(self._stack)


def _child(parent: _Element, tag: str, attribute_text: str) -> _Element:
    attributes = {
        key: a or b or c for key, a, b, c in ATTRIBUTE.findall(attribute_text.lower())
    }
    zone = parent.zone
    can_override = parent.overrulable
    if tag in BOILERPLATE_ELEMENTS or attributes and _is_hidden(attributes):
        zone, can_override = Zone.FURNITURE, False
    elif (
        attributes
        and tag not in ("html", "body", "main")
        and (names := _boilerplate_names(attributes, zone))
    ):
        zone = Zone.FURNITURE
        can_override = can_override and names == {"sidebar"}
    elif tag == "form" or tag == "header" and zone == Zone.UNMARKED:
        zone = Zone.FURNITURE
    elif tag == "main" or attributes.get("role") == "main":
        zone = Zone.MAIN if can_override else zone
    elif tag == "article" or attributes.get("itemprop") == "articlebody":
        zone = (
            Zone.ARTICLE
            if zone != Zone.FURNITURE or can_override and parent.name == "form"
            else zone
        )
    path_hash = parent.slot
    if tag not in INLINE_ELEMENTS and tag not in ("html", "body"):
        class_or_id = (
            re.sub(r"\d+", "", attributes.get("class") or attributes.get("id", ""))
            if attributes
            else ""
        )
        path_hash = zlib.crc32(f"/{tag}.{class_or_id}".encode(), path_hash)
    in_link = parent.in_link or tag == "a" and "href" in attributes
    return _Element(
        tag, path_hash, zone, can_override, in_link, parent.in_title or tag == "h1"
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or INVISIBLE_STYLE.search(attributes.get("style", "")) is not None
    )


def _boilerplate_names(attributes: dict[str, str], zone: int) -> set[str]:
    names = " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
    words = set(re.findall("[a-z]+", MODIFIER_CLASS.sub("", names)))
    # An article's own header contains its title, so only the page header counts as boilerplate.
    is_page_header = (
        "header" in words
        and zone == Zone.UNMARKED
        and not words & {"article", "entry", "post"}
    )
    return words & BOILERPLATE_NAMES | ({"header"} if is_page_header else set())
