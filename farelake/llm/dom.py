"""Parse a web page into a tree of block-level elements and the text blocks they contain.

The parser is as lenient as a browser: end tags may be missing, unmatched or out of order.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import xxhash

# HTML tags grouped by role.
_PROSE_TAGS = {
    *"p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption".split(),
    *"table caption thead tbody tfoot tr td th".split(),
}
_BOILERPLATE_TAGS = {*"nav menu header footer aside form dialog".split()}
_CONTAINER_TAGS = {
    *"div section article main address center details summary fieldset hgroup".split()
}
_ARTICLE_TAGS = ("article", "main")
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_NON_TEXT_TAGS = {
    *"button select datalist template svg canvas object video audio".split()
}
_VOID_TAGS = {
    *"area base br col embed hr img input link meta param source track wbr".split()
}
_IGNORED_TAGS = {"html", "head", "body"}
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe|noframes"
_HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Siblings with these tags get separate nodes by position; others, like paragraphs, share a node.
_POSITIONAL_TAGS = {"div", "section", "table", "td", "ul"}

# Keywords in class names, ids and roles that indicate boilerplate.
_BOILERPLATE_WORDS = {
    *"nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar".split(),
    *"header masthead topbar banner footer contentinfo copyright".split(),
    *"sidebar aside complementary widget related share sharing social".split(),
    *"cookie cookies consent gdpr notice popup modal dialog alertdialog".split(),
    *"ad ads advert adverts advertisement advertising sponsor sponsored promo".split(),
    *"newsletter subscribe signup login search comment comments reply replies".split(),
}
# Headings of comment and related-content sections, in English, German, French and Spanish.
_BOILERPLATE_TITLES = {
    *(
        "comment",
        "comments",
        "reader comments",
        "replies",
        "leave a comment",
        "leave a reply",
    ),
    *(
        "related articles",
        "related posts",
        "related stories",
        "most read",
        "you may also like",
    ),
    *("kommentare", "leserkommentare", "ähnliche artikel", "meistgelesen"),
    *("commentaires", "laisser un commentaire", "articles similaires", "à lire aussi"),
    *("comentarios", "deja un comentario", "artículos relacionados", "lo más leído"),
}
_LETTERS = re.compile(r"[^\W\d_]+")
# Class names that describe a layout or a topic, such as has-sidebar or tag-cookies.
_MODIFIER_CLASS = re.compile(
    r"(?:^|[-_])(?:has|with|without|no|tag|category)[-_]", re.IGNORECASE
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Auto-generated name parts (numbers, or tokens in which letters follow digits) carry no meaning.
_GENERATED_NAME_PART = re.compile(
    r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9]++[A-Za-z][A-Za-z0-9]*|[0-9]+"
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?)*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?"
    rf"|({_RAW_TEXT_TAGS})(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\b[^>]*>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAMING_ATTRIBUTES = ("class", "id", "role")
_RELEVANT_ATTRIBUTE = re.compile(r"\b(?:class|id|role|hidden|style)\b", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# An overlong numeric character reference would exceed the digit limit of Python's integer parser.
_LONG_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# A container with at most this much text besides its headline is only the article's header.
_BYLINE_CHARS = 200

# Deeper elements share the tree node of their ancestor at this depth. Their text is kept.
MAX_DEPTH = 64


@dataclass(slots=True, eq=False)
class Element:
    """A block element. Across a site, elements with the same path and signature share a node."""

    tag: str
    parent: "Element | None"
    branch: tuple[int, ...]  # node ids on the path from the root to this element
    is_plain: bool = False  # a prose element without class or id
    looks_like_furniture: bool = False
    leads_to_article: bool = False  # contains the page's declared article or headline
    in_article: bool = False
    is_beside_article: bool = (
        False  # its own text is outside the page's declared article
    )
    children: dict[str, int] = field(
        default_factory=dict
    )  # child count per signature, in order

    @property
    def node(self) -> int:
        return self.branch[-1]

    def lineage(self) -> "list[Element]":
        """Return the element and its ancestors, nearest first."""
        path = [self]
        while path[-1].parent:
            path.append(path[-1].parent)
        return path


class Block(NamedTuple):
    """Text between block boundaries, with entities decoded and whitespace collapsed."""

    element: Element
    text: str
    link_chars: int


class Page(NamedTuple):
    """A page's elements, parents before children, and its blocks in document order."""

    elements: list[Element]
    blocks: list[Block]


def stable_hash(text: str, seed: int = 0) -> int:
    """Return a hash that is deterministic across processes and fits in a signed long."""
    return xxhash.xxh64_intdigest(text.encode(errors="replace"), seed) >> 1


def parse_page(html: str) -> Page:
    """Parse HTML into elements and text, skipping scripts, styles, controls and hidden content."""
    builder = _PageBuilder()
    parts = _MARKUP.split(html)
    builder.add_text(parts[0])
    for is_end, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if is_end:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    builder.end_block()
    _mark_article(builder.page)
    return builder.page


def select_subtrees(page: Page, predicate: Callable[[Element], bool]) -> set[Element]:
    """Return the elements that match ``predicate`` and all their descendants."""
    selected = set()
    for element in page.elements:
        if element.parent in selected or predicate(element):
            selected.add(element)
    return selected


class _OpenTag(NamedTuple):
    """An open tag and the parser state for the text inside it."""

    tag: str
    element: Element
    is_muted: bool
    is_link: bool


class _PageBuilder:
    def __init__(self):
        root = Element("body", None, (0,))
        self.page = Page([root], [])
        self.stack = [_OpenTag("body", root, False, False)]
        self.open_tags: dict[str, int] = {}
        self.texts: list[str] = []
        self.link_chars = 0

    def add_text(self, text: str) -> None:
        current = self.stack[-1]
        if not current.is_muted:
            self.texts.append(
                unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self.link_chars += current.is_link and len(self.texts[-1])

    def end_block(self) -> None:
        if self.texts:
            if text := " ".join("".join(self.texts).split()):
                block = Block(
                    self.stack[-1].element, text, min(self.link_chars, len(text))
                )
                self.page.blocks.append(block)
            self.texts, self.link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.add_text(" ")
        elif tag == "hr":
            self.end_block()
        elif tag in _BLOCK_TAGS:
            self._open_block(tag, attributes)
        elif not (
            tag in _VOID_TAGS
            or tag in _IGNORED_TAGS
            or (tag != "a" and attributes.endswith("/"))
        ):
            _, is_boilerplate, is_hidden = _classify_attributes(attributes)
            _, element, skip_text, is_link = self.stack[-1]
            # In highlighted source code, a class such as "comment" marks syntax, not boilerplate.
            is_boilerplate &= not (
                self.open_tags.get("pre") or self.open_tags.get("code")
            )
            skip_text = (
                skip_text or is_boilerplate or is_hidden or tag in _NON_TEXT_TAGS
            )
            self._push(_OpenTag(tag, element, skip_text, is_link or tag == "a"))

    def close(self, tag: str) -> None:
        if tag in _HEADING_TAGS and self.stack[-1].element.tag in _HEADING_TAGS:
            tag = self.stack[-1].element.tag
        if not self.open_tags.get(tag):
            return
        if tag in _BLOCK_TAGS:
            self.end_block()
        # The end tag of an inline element never closes a block.
        while tag in _BLOCK_TAGS or self.stack[-1].tag not in _BLOCK_TAGS:
            closed_tag = self.stack.pop().tag
            self.open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _open_block(self, tag: str, attributes: str) -> None:
        self.end_block()
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            parent_tag := self.stack[-1].element.tag
        ) == "p" or parent_tag in tags_to_close:
            self.close(parent_tag)
        _, parent, skip_text, is_link = self.stack[-1]
        # Ignore a heading's id, which is usually just an anchor derived from its text.
        naming_attrs = ("class", "role") if tag in _HEADING_TAGS else _NAMING_ATTRIBUTES
        names, is_boilerplate, is_hidden = _classify_attributes(
            attributes, naming_attrs
        )
        signature = f"{tag} {names}"
        ordinal = parent.children[signature] = parent.children.get(signature, 0) + 1
        node = stable_hash(
            f"{signature} {ordinal}" if tag in _POSITIONAL_TAGS else signature,
            parent.node,
        )
        branch = (*parent.branch, node)[:MAX_DEPTH]
        is_plain = tag in _PROSE_TAGS and not names
        element = Element(
            tag, parent, branch, is_plain, is_boilerplate or tag in _BOILERPLATE_TAGS
        )
        self.page.elements.append(element)
        self._push(_OpenTag(tag, element, skip_text or is_hidden, is_link))

    def _push(self, open_tag: _OpenTag) -> None:
        self.stack.append(open_tag)
        self.open_tags[open_tag.tag] = self.open_tags.get(open_tag.tag, 0) + 1


def _classify_attributes(
    attributes: str, naming_attrs: tuple[str, ...] = _NAMING_ATTRIBUTES
) -> tuple[str, bool, bool]:
    """Return an element's class, id and role names, plus its boilerplate and hidden flags."""
    if not (attributes and _RELEVANT_ATTRIBUTE.search(attributes)):
        return "", False, False
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    raw_names = " ".join(values.get(attribute, "") for attribute in naming_attrs)
    names = sorted(_GENERATED_NAME_PART.sub("", raw_names).split())
    semantic_names = " ".join(
        name for name in names if not _MODIFIER_CLASS.search(name)
    )
    is_boilerplate = any(
        word.lower() in _BOILERPLATE_WORDS
        for word in _NAME_PART.findall(semantic_names)
    )
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return " ".join(names), is_boilerplate, is_hidden


def _mark_article(page: Page) -> None:
    """Mark the article declared by the page's markup. Its ancestors are never boilerplate."""
    for element in page.elements[1:]:
        element.in_article = element.tag in _ARTICLE_TAGS or element.parent.in_article

    def has_boilerplate_tag(element: Element) -> bool:
        is_article_header = element.tag == "header" and element.in_article
        return (
            element.tag in _BOILERPLATE_TAGS
            and element.tag != "form"
            and not is_article_header
        )

    excluded = select_subtrees(page, has_boilerplate_tag)
    main_elements, headlines = (
        [
            element
            for element in page.elements
            if element.tag == tag and element not in excluded
        ]
        for tag in ("main", "h1")
    )
    headline = next((element for element in headlines if element.in_article), None)
    wrappers = [
        e
        for anchor in (*main_elements[:1], headline)
        if anchor
        for e in anchor.lineage()
    ]
    if headlines and not wrappers:
        char_counts = _count_chars_by_element(page)
        wrappers = [
            e
            for e in headlines[0].lineage()
            if 2 * char_counts[e] > char_counts[page.elements[0]]
        ]
    for element in wrappers:
        element.leads_to_article, element.looks_like_furniture = True, False
    headline = headline or next(iter(headlines), None)
    _mark_boilerplate_by_heading(page, headline)
    _mark_outside_article(page, headline)


def _mark_boilerplate_by_heading(page: Page, headline: Element | None) -> None:
    """Mark containers that start with a heading such as "3 comments" as boilerplate.

    Headings inside the article, or the container of its headline and body, are exempt because they
    are section titles.
    """
    boilerplate_headings = {
        element
        for element, text, _ in page.blocks
        if element.tag in _HEADING_TAGS
        and " ".join(_LETTERS.findall(text.lower())) in _BOILERPLATE_TITLES
    }
    if not (boilerplate_headings and headline):
        return
    char_counts = _count_chars_by_element(page)
    candidates = (
        e
        for e in headline.lineage()
        if char_counts[e] > char_counts[headline] + _BYLINE_CHARS
    )
    article_root = next(candidates, page.elements[0])
    exempt = select_subtrees(
        page, lambda element: element is article_root or element.tag == "article"
    )
    visited = set(headline.lineage())
    for element, _, _ in page.blocks:
        if (
            element in boilerplate_headings
            and element not in exempt
            and element.parent not in visited
        ):
            element.parent.looks_like_furniture = True
        while element not in visited:
            visited.add(element)
            element = element.parent


def _mark_outside_article(page: Page, headline: Element | None) -> None:
    """Mark elements outside the declared articles if those contain the headline or most text."""
    boilerplate = select_subtrees(page, lambda element: element.looks_like_furniture)
    blocks = [block for block in page.blocks if block.element not in boilerplate]
    for tag in _ARTICLE_TAGS:
        article_elements = select_subtrees(page, lambda element: element.tag == tag)
        net_chars = sum(
            len(text) * (1 if element in article_elements else -1)
            for element, text, _ in blocks
        )
        if headline in article_elements or net_chars > 0:
            for element in page.elements:
                element.is_beside_article = (
                    element not in article_elements and element is not headline
                )
            return


def _count_chars_by_element(page: Page) -> dict[Element, int]:
    char_counts = dict.fromkeys(page.elements, 0)
    for block in page.blocks:
        char_counts[block.element] += len(block.text)
    for element in reversed(page.elements[1:]):
        char_counts[element.parent] += char_counts[element]
    return char_counts
