"""Parse an HTML page into a tree of layout elements and the blocks of visible text they contain."""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML tags grouped by their function in a page.
_RAW_TEXT_TAGS = "script style title textarea iframe noscript noframes noembed".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_UNSTACKED_TAGS = _VOID_TAGS | {"html", "head", "body"}
_HIDDEN_TAGS = set(
    "template svg canvas object audio video select option datalist button".split()
)
_PARAGRAPH_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre caption figcaption summary address".split()
)
_LABEL_TAGS = set("h1 h2 h3 h4 h5 h6 th dt caption summary".split())
_CONTAINER_TAGS = set(
    "ul ol dl table thead tbody tfoot tr td th blockquote figure details hgroup".split()
)
_BOILERPLATE_TAGS = set("nav menu footer aside form dialog search".split())
_LAYOUT_TAGS = (
    set("div section article main header center fieldset".split()) | _BOILERPLATE_TAGS
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _CONTAINER_TAGS | _LAYOUT_TAGS | {"hr"}
_SCOPE_TAGS = _BLOCK_TAGS | _HIDDEN_TAGS
# Open elements that each start tag implicitly closes. Every block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Class, id and role keywords that mark an element as boilerplate.
_ADVERT_NAMES = set("ad ads advert adverts advertisement sponsored promo".split())
_MASTHEAD_NAMES = set("banner masthead nav navbar navigation menu".split())
_BOILERPLATE_NAMES = _ADVERT_NAMES.union(
    _MASTHEAD_NAMES,
    """advertising sponsor breadcrumb breadcrumbs pagination footer contentinfo sidebar
    complementary related share sharing social newsletter subscribe cookie cookies consent notice
    alert popup modal dialog comment comments replies""".split(),
)
# Position and container words allowed in boilerplate names: `cookie-bar` matches, `share-price` does not.
_NEUTRAL_WORDS = set(
    """site page main primary secondary global top bottom left right inline sticky bar box area
    block section panel widget container wrapper wrap slot unit list item items links buttons icons
    tools form signup thread body text content media user reader post posts article articles entry
    story stories""".split()
)
# Words that distinguish an article header from the page header.
_ARTICLE_WORDS = {"article", "entry", "post", "story", "content"}
# Shorter blocks, such as "Yes" or a price, count as labels because they repeat by chance.
_LABEL_CHARS = 10

_TAG_END_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    rf"<(?:!--(?:-?>|.*?(?:-->|\Z))|({'|'.join(_RAW_TEXT_TAGS)})(?=[\s/>]){_TAG_END_PATTERN}"
    rf"(?:(?<=/)>|.*?(?:</\1\b[^>]*+>?|\Z))|(/?)([a-z][^\s/>]*+)({_TAG_END_PATTERN})>?|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE_RE = re.compile("class|id|role|style|hidden", re.IGNORECASE)
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Classes such as `has-sidebar` that describe an element's state or topic rather than its type.
_QUALIFIER_RE = re.compile(r"(?:has|no|with|without|is|tag|category)[-_]")
# Keep at most eight digits: that already exceeds the Unicode range, and `int` rejects thousands.
_NUMERIC_REFERENCE_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Role(IntEnum):
    """Classification of a node based on its markup."""

    # Boilerplate such as a menu, advert or comment, or any descendant of one.
    FURNITURE = 0
    # A leaf outside all articles on a page that explicitly marks up its main content.
    BESIDE = 1
    # The leaf that holds the unstyled paragraphs of the page's main article.
    ARTICLE = 2


class _BoilerplateHint(IntEnum):
    """Strength of a boilerplate signal. Forms and some names are weak, as they may wrap a whole page."""

    NONE = 0
    LOOSE = 1
    FIRM = 2


@dataclass(slots=True)
class Node:
    """A layout element, or a leaf grouping the same-style paragraphs directly inside one.

    ``style`` is the element's tag, classes and id. ``children`` is None for a leaf. ``naming`` is
    the strongest boilerplate hint on the node or any of its ancestors.
    """

    parent: int
    style: str
    children: list[int] | None
    role: Role | None = None
    naming: _BoilerplateHint = _BoilerplateHint.NONE
    in_article: bool = False
    is_article: bool = False
    leaves: dict[str, int] = field(default_factory=dict)


class Block(NamedTuple):
    """A block of text with its leaf index, number of link characters and label flag."""

    leaf: int
    text: str
    linked: int
    is_label: bool


class _OpenElement(NamedTuple):
    """An open element, with the node and leaf that receive its text and whether it is hidden."""

    tag: str
    node: int
    leaf: int | None
    unseen: bool


class Outline:
    """A parsed page, with ``nodes`` ordered parents first and ``blocks`` in document order.

    Like a browser, the parser closes unclosed elements and ignores unmatched end tags. Line breaks
    and all Unicode whitespace characters are treated as whitespace.
    """

    def __init__(self, html: str) -> None:
        self.nodes = [Node(-1, "body", [])]
        self.blocks: list[Block] = []
        self._open = [_OpenElement("", 0, None, False)]
        self._depths = Counter()
        self._pending, self._linked = [], 0
        self._landmarks = {"h1": [], "main": []}
        parts = iter(_MARKUP_RE.split(html.removeprefix("\ufeff")))
        self._text(next(parts))
        for _, is_end, tag, attributes, text in zip(parts, parts, parts, parts, parts):
            if is_end:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._text(text)
        self._end_block()
        self._assign_roles()

    def _text(self, text: str) -> None:
        if not self._open[-1].unseen:
            if "&" in text:
                text = unescape(_NUMERIC_REFERENCE_RE.sub(r"&#\1", text))
            self._pending.append(text)
            if self._depths["a"]:
                self._linked += len(text)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            for implied_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._end(implied_tag, past_blocks=False)
        elif tag == "a":
            self._end(tag)
        elif tag == "br":
            self._text(" ")
        is_anchor = tag == "a" and "href" not in attributes.lower()
        if not (
            tag in _UNSTACKED_TAGS
            or is_anchor
            or (tag in _HIDDEN_TAGS and attributes.endswith("/"))
        ):
            self._open.append(self._element(tag, attributes))
            self._depths[tag] += 1

    def _element(self, tag: str, attributes: str) -> _OpenElement:
        """Open an element. Lists and tables count as layout unless they appear among paragraphs."""
        _, node, leaf, parent_hidden = self._open[-1]
        parent = self.nodes[node]
        names, words, is_hidden = _parse_attributes(attributes)
        if parent_hidden or is_hidden or tag in _HIDDEN_TAGS:
            return _OpenElement(tag, node, leaf, True)
        if tag not in _BLOCK_TAGS:
            in_code = self._depths["pre"] or self._depths["code"]
            return _OpenElement(
                tag, node, leaf, not (in_code or words.isdisjoint(_ADVERT_NAMES))
            )
        hint = _get_boilerplate_hint(tag, words, parent.in_article)
        is_text = leaf or tag in _PARAGRAPH_TAGS or parent.leaves or parent.is_article
        if hint or tag in _LAYOUT_TAGS or not is_text:
            element = Node(
                node, tag + names, [], Role.FURNITURE if hint else None, hint
            )
            element.in_article, element.is_article = (
                tag in ("article", "main"),
                tag == "article",
            )
            node, leaf = self._add(element), None
        elif not leaf:
            leaf = self._leaf(node, names)
        if tag in self._landmarks:
            self._landmarks[tag].append(leaf or node)
        return _OpenElement(tag, node, leaf, False)

    def _end(self, tag: str, past_blocks: bool = True) -> None:
        """Close the innermost open ``tag``. Inline elements never close across a block boundary."""
        if not self._depths[tag]:
            return
        depth = len(self._open) - 1
        while self._open[depth].tag != tag:
            if self._open[depth].tag in _SCOPE_TAGS and not (
                past_blocks and tag in _SCOPE_TAGS
            ):
                return
            depth -= 1
        if tag in _BLOCK_TAGS:
            self._end_block()
        while len(self._open) > depth:
            self._depths[self._open.pop().tag] -= 1

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pending).split()):
            leaf = self._open[-1].leaf or self._leaf(self._open[-1].node, "")
            is_label = len(text) < _LABEL_CHARS or self._open[-1].tag in _LABEL_TAGS
            self.blocks.append(
                Block(leaf, text, min(self._linked, len(text)), is_label)
            )
        self._pending, self._linked = [], 0

    def _add(self, node: Node) -> int:
        parent = self.nodes[node.parent]
        node.naming = max(node.naming, parent.naming)
        node.in_article |= parent.in_article
        parent.children.append(len(self.nodes))
        self.nodes.append(node)
        return len(self.nodes) - 1

    def _leaf(self, parent_index: int, style: str) -> int:
        leaves = self.nodes[parent_index].leaves
        if style not in leaves:
            leaves[style] = self._add(Node(parent_index, style, None))
        return leaves[style]

    def _assign_roles(self) -> None:
        """Assign node roles, treating ancestors of the title or ``<main>`` as page wrappers.

        Wrappers are never boilerplate, regardless of their names. The main article is the one
        containing the title, or else the only article on the page.
        """
        nodes = self.nodes
        main_nodes = self._landmarks["main"]
        headings = (
            i for i in self._landmarks["h1"] if nodes[i].naming < _BoilerplateHint.FIRM
        )
        title = min(
            headings, key=lambda i: (nodes[i].naming, -nodes[i].in_article), default=0
        )
        wrappers = {0}
        for index in (title, *main_nodes):
            while index not in wrappers:
                wrappers.add(index)
                nodes[index].role, index = None, nodes[index].parent
        for node in nodes[1:]:
            if nodes[node.parent].role == Role.FURNITURE:
                node.role = Role.FURNITURE
        articles = {
            i for i, node in enumerate(nodes) if node.is_article and node.role is None
        }
        main_articles = articles if len(articles) == 1 else articles & wrappers
        for index, node in enumerate(nodes):
            if node.children is None and node.role is None:
                if node.parent in main_articles and not node.style:
                    node.role = Role.ARTICLE
                elif (
                    (main_articles or main_nodes)
                    and not node.in_article
                    and index != title
                ):
                    node.role = Role.BESIDE


def _get_boilerplate_hint(
    tag: str, words: frozenset[str], in_article: bool
) -> _BoilerplateHint:
    is_header = tag == "header" or "header" in words
    if is_header and not in_article and words.isdisjoint(_ARTICLE_WORDS):
        return _BoilerplateHint.FIRM
    if (tag in _BOILERPLATE_TAGS and tag != "form") or words & _MASTHEAD_NAMES:
        return _BoilerplateHint.FIRM
    return (
        _BoilerplateHint.LOOSE
        if tag == "form" or words & _BOILERPLATE_NAMES
        else _BoilerplateHint.NONE
    )


def _parse_attributes(attributes: str) -> tuple[str, frozenset[str], bool]:
    """Return the class, id and role names without digits, their layout keywords and a hidden flag."""
    if not _RELEVANT_ATTRIBUTE_RE.search(attributes):
        return "", frozenset(), False
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(attributes)
    }
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_RE.search(values.get("style", "").lower())
    )
    names = (
        name for key in ("class", "id", "role") for name in values.get(key, "").split()
    )
    names = {
        re.sub("[0-9]+", "", f".{name}")
        for name in names
        if not _QUALIFIER_RE.match(name)
    }
    return (
        "".join(sorted(names)),
        frozenset().union(*map(_extract_layout_words, names)),
        is_hidden,
    )


@lru_cache(maxsize=4096)
def _extract_layout_words(name: str) -> frozenset[str]:
    """Return the words in ``name`` if all are layout keywords, otherwise an empty set."""
    words = frozenset(map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", name)))
    return (
        frozenset()
        if words - _BOILERPLATE_NAMES - _NEUTRAL_WORDS - {"header"}
        else words
    )
