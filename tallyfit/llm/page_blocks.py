"""Parse an HTML page into text blocks, each linked to its element in the document tree.

The parser handles any input in linear time: unclosed elements are closed with their parent,
unmatched end tags are ignored, and an unterminated comment, script or tag extends to the end of
the page.
"""

import re
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from html import unescape

# Elements whose content is neither parsed as markup nor rendered as body text.
RAW_TEXT_TAGS = "script style title textarea noscript iframe noembed noframes".split()
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    search section summary table tbody td tfoot th thead tr ul""".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav search".split())
# Maps an open element's tag to the start tags that implicitly close it.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Keywords in a class, id or role attribute that indicate boilerplate or article content.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog
    disclaimer disqus foot footer gdpr masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo recommended related replies reply respond share sharing side
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
ARTICLE_KEYWORDS = frozenset(
    "article articlebody content entry main post story".split()
)

MARKUP_PATTERN = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
        | ({"|".join(RAW_TEXT_TAGS)})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
        | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
        | [!?/][^>]*>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Zone(IntEnum):
    """Page region inferred from markup. An element takes the max over itself and its ancestors."""

    UNMARKED = 0
    LIKELY_ARTICLE = 1
    ARTICLE = 2
    HEADER = 3
    LIKELY_FRAME = 4
    FRAME = 5
    UNSHOWN = 6


@dataclass(slots=True, eq=False)
class Element:
    """A block element with the character and headline counts of its subtree.

    It spans the page's text blocks in the index range ``[first, stop)``.
    """

    tag: str
    parent: "Element | None"
    depth: int
    zone: Zone
    attributes: str = ""
    first: int = 0
    stop: int = 0
    characters: int = 0
    headlines: int = 0

    @property
    def look(self) -> tuple[str, str]:
        """The (tag, class) signature, which sections of the same article tend to share."""
        return self.tag, _parse_attributes(self.attributes).get("class", "")


@dataclass(slots=True)
class TextBlock:
    """The text between two block tags, with the number of characters inside links."""

    text: str
    linked: int
    element: Element

    @property
    def prose(self) -> int:
        """The number of characters outside links."""
        return len(self.text) - self.linked


def parse_blocks(html: str) -> list[TextBlock]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _PageParser()
    position = 0
    for match in MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(html[position:])
    return parser.finish()


class _PageParser:
    def __init__(self):
        self.current = Element("", None, 0, Zone.UNMARKED)
        self.elements, self.blocks = [self.current], []
        self.open_tags: dict[str, int] = {}
        self.parts = []
        self.linked = 0
        self.in_link = False

    def add_text(self, text: str) -> None:
        if self.current.zone != Zone.UNSHOWN:
            text = (
                unescape(LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self.parts.append(text)
            self.linked += len(text.strip()) if self.in_link else 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.add_text(" ")
        elif tag == "hr":
            self._end_block()
        elif tag == "a":
            self.in_link = "href" in attributes.lower()
        if tag in VOID_TAGS or (tag not in BLOCK_TAGS and attributes.endswith("/")):
            return
        if tag in BLOCK_TAGS:
            self._end_block()
            while tag in IMPLICITLY_CLOSED_BY.get(self.current.tag, ()):
                self._pop()
        zone = (
            Zone.UNSHOWN
            if self.current.zone == Zone.UNSHOWN
            else _infer_element_zone(tag, attributes)
        )
        if tag in BLOCK_TAGS or zone == Zone.UNSHOWN:
            depth = self.current.depth + 1
            self.current = Element(
                tag, self.current, depth, zone, attributes, len(self.blocks)
            )
            self.elements.append(self.current)
            self.open_tags[tag] = self.open_tags.get(tag, 0) + 1

    def close(self, tag: str) -> None:
        self.in_link &= tag not in ("a", "li", "td", "nav")
        if tag in BLOCK_TAGS:
            self._end_block()
        while self.open_tags.get(tag) and self._pop() != tag:
            pass

    def finish(self) -> list[TextBlock]:
        """Close open elements, resolve zones using subtree totals and return the text blocks."""
        self._end_block()
        root, *elements = self.elements
        root.stop = len(self.blocks)
        while self.current is not root:
            self._pop()
        for element in reversed(elements):
            element.parent.characters += element.characters
            element.parent.headlines += element.headlines + (
                element.tag in ("h1", "main")
            )
        for element in elements:
            text_fraction = element.characters / max(root.characters, 1)
            # A form or "with-sidebar" wrapper around the headline and most text is not boilerplate.
            wraps_page = text_fraction > 0.5 and element.headlines or text_fraction == 1
            is_article_header = (
                element.parent.zone != Zone.UNMARKED and element.headlines
            )
            if element.zone in (Zone.HEADER, Zone.LIKELY_FRAME) and wraps_page:
                element.zone = Zone.UNMARKED
            elif element.zone == Zone.HEADER and is_article_header:
                element.zone = Zone.UNMARKED
            element.zone = max(element.zone, element.parent.zone)
        return self.blocks

    def _end_block(self) -> None:
        if self.parts and (text := " ".join("".join(self.parts).split())):
            self.blocks.append(
                TextBlock(text, min(self.linked, len(text)), self.current)
            )
            self.current.characters += len(text)
        self.parts, self.linked = [], 0

    def _pop(self) -> str:
        self.current.stop = len(self.blocks)
        tag, self.current = self.current.tag, self.current.parent
        self.open_tags[tag] -= 1
        return tag


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(attributes)
    }


def _infer_element_zone(tag: str, attributes: str) -> Zone:
    attr_values = _parse_attributes(attributes)
    if tag in ("html", "body"):
        return Zone.UNMARKED
    style = attr_values.get("style", "").replace(" ", "").lower()
    is_hidden = (
        "hidden" in attr_values
        or "display:none" in style
        or "visibility:hidden" in style
    )
    if tag in HIDDEN_TAGS or is_hidden:
        return Zone.UNSHOWN
    # Ignore a heading's id: it repeats the heading text and does not indicate a role.
    hint_attrs = (
        ("class", "role") if tag[1:].isdigit() else ("class", "role", "id", "itemprop")
    )
    return _infer_zone_from_names(
        tag, " ".join(attr_values[name] for name in hint_attrs if name in attr_values)
    )


@lru_cache(maxsize=4096)
def _infer_zone_from_names(tag: str, names: str) -> Zone:
    names = re.sub(r"(?<!\S)(?:category|tag|has|no)-\S+", "", names)
    words = {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", names)}
    if tag in BOILERPLATE_TAGS:
        return Zone.FRAME
    if tag == "form" or (tag != "main" and words & BOILERPLATE_KEYWORDS):
        return Zone.LIKELY_FRAME
    if tag == "header" or "header" in words:
        return Zone.HEADER
    if tag == "article":
        return Zone.ARTICLE
    return (
        Zone.LIKELY_ARTICLE
        if tag == "main" or words & ARTICLE_KEYWORDS
        else Zone.UNMARKED
    )
