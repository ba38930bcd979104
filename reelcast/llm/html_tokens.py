"""Lenient parsing of possibly malformed HTML into properly nested block elements and text blocks."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache

TEXT, LINK, PAGE = "#text", "#link", "#page"
# Label suffix for elements that are hidden or explicitly marked as boilerplate by their tag or role.
BOILERPLATE = "!"
# Label suffix for elements whose class or id only suggests boilerplate.
SUSPECTED_BOILERPLATE = "~"

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | set(
    "address blockquote caption dd dt figcaption li p pre summary td th".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav noscript select svg template".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation toolbar".split()
)
# Class and id keywords for adverts and other boilerplate: menus, notices, sidebars and reader comments.
ADVERT_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | set(
    """alert banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright dialog disclaimer foot
    footer header masthead menu modal nav navbar navigation newsletter notice pager pagination popup related replies
    reply share sharing side sidebar signup social subscribe toolbar widget""".split()
)
# Keywords for article content, and neutral keywords that only describe position or layout.
ARTICLE_WORDS = frozenset("article body content entry post story text".split())
LAYOUT_WORDS = frozenset(
    """area articles bar block bottom box buttons col column container form inline inner item items left links list
    main page panel posts primary reader right secondary section site slot stories top unit user wrap wrapper""".split()
)

_BLOCK_TAGS = PARAGRAPHS | set(
    """article aside center details dialog div dl fieldset figure footer form header hgroup hr main menu nav
    noscript ol section table tbody template tfoot thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to (unclosed sibling tags it implicitly closes, ancestor tags that stop the search).
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Truncate numeric references: eight digits already exceed any code point, and `html.unescape` rejects thousands.
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{8})[0-9]*")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(slots=True)
class Element:
    """A block element with its children, or a `TEXT` or `LINK` leaf with the index of its text block."""

    label: str
    children: list[Element] = field(default_factory=list)
    block: int | None = None


def tag_from_label(label: str) -> str:
    """Extract the tag name from an element label."""
    return label.rstrip(BOILERPLATE + SUSPECTED_BOILERPLATE).partition(".")[0]


def parse_page(source: str) -> tuple[Element, list[str]]:
    """Parse HTML into a block element tree and text blocks, decoding entities and collapsing whitespace.

    Scripts, styles and comments are dropped, inline tags are reduced to their text, and line breaks
    become whitespace. Unclosed elements are closed as in a browser, and unmatched end tags are ignored.
    There is no limit on nesting depth.
    """
    parser = _PageParser()
    tokens = _MARKUP.split(source)
    for text, slash, tag, attributes in zip(
        tokens[::5], tokens[2::5], tokens[3::5], tokens[4::5]
    ):
        if text:
            parser.add_text(text)
        if tag and slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(tokens[-1])
    parser.end_block()
    return parser.path[0], parser.blocks


class _PageParser:
    def __init__(self):
        self.path = [Element(PAGE)]
        self.tags = [PAGE]
        self.n_open = Counter()
        self.blocks = []
        self.pending = []
        self.linked_chars = 0
        self.in_link = False
        self.hidden_by = None

    def add_text(self, text: str) -> None:
        if not self.hidden_by:
            self.pending.append(
                html.unescape(
                    _LONG_REFERENCE.sub(r"&#\1", text) if "&#" in text else text
                )
            )
            self.linked_chars += len(self.pending[-1].strip()) if self.in_link else 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._end_unclosed(tag)
            if tag not in _VOID_TAGS:
                self.path[-1].children.append(Element(_build_label(tag, attributes)))
                self.path.append(self.path[-1].children[-1])
                self.tags.append(tag)
                self.n_open[tag] += 1
        elif tag == "br":
            self.pending.append(" ")
        elif (
            tag not in _VOID_TAGS
            and tag not in ("html", "body")
            and not attributes.endswith(("'/", '"/', " /"))
        ):
            self.in_link |= tag == "a"
            if not self.hidden_by and _build_label(tag, attributes).endswith(
                (BOILERPLATE, SUSPECTED_BOILERPLATE)
            ):
                self.hidden_by = tag

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._leave({tag}, stop_at=set())
        self.in_link &= tag != "a"
        self.hidden_by = None if tag == self.hidden_by else self.hidden_by

    def end_block(self) -> None:
        if self.pending and (text := " ".join("".join(self.pending).split())):
            label = LINK if self.linked_chars > 0.6 * len(text) else TEXT
            self.path[-1].children.append(Element(label, block=len(self.blocks)))
            self.blocks.append(text)
            self.in_link = False
        self.pending, self.linked_chars, self.hidden_by = [], 0, None

    def _end_unclosed(self, tag: str) -> None:
        if self.tags[-1] == "p" or self.tags[-1] in HEADINGS:
            self._close_from(len(self.tags) - 1)
        if tag in _IMPLICIT_CLOSE_RULES:
            self._leave(*_IMPLICIT_CLOSE_RULES[tag])

    def _leave(self, tags: set[str], stop_at: set[str]) -> None:
        if any(map(self.n_open.get, tags)):
            for depth in range(len(self.tags) - 1, 0, -1):
                if self.tags[depth] in stop_at:
                    return
                if self.tags[depth] in tags:
                    return self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        while len(self.tags) > depth:
            self.n_open[self.tags.pop()] -= 1
        del self.path[depth:]


@lru_cache(1 << 14)
def _build_label(tag: str, attributes: str) -> str:
    """Build a label from the tag and the first word of its class or id, which is stable across pages."""
    attrs = {
        name.lower(): value.strip("'\"")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    raw_names = f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
    names = [
        words
        for name in raw_names
        if (words := [word.lower() for word in _NAME_WORDS.findall(name)])
    ]
    label = ".".join([tag, names[0][0]]) if names else tag
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    if is_hidden or tag in BOILERPLATE_TAGS or attrs.get("role") in BOILERPLATE_ROLES:
        return label + BOILERPLATE
    keywords = (
        BOILERPLATE_WORDS
        if tag in _BLOCK_TAGS and tag not in HEADINGS
        else ADVERT_WORDS
    )
    return label + SUSPECTED_BOILERPLATE * _matches_keywords(names, keywords)


def _matches_keywords(names: list[list[str]], keywords: frozenset[str]) -> bool:
    """Check whether any class or id name consists only of `keywords`, ignoring article and layout words.

    "ad-slot" matches, but "no-ads" and "related-work" do not. A name made up entirely of article
    words overrides any match.
    """
    term_sets = [set(words) - ARTICLE_WORDS - LAYOUT_WORDS for words in names]
    return any(terms and terms <= keywords for terms in term_sets) and not any(
        map(ARTICLE_WORDS.issuperset, names)
    )
