"""Parse arbitrary HTML into a tree of block elements and text blocks.

An element is ``[label, children]`` and a text block is ``[text, link character count]``, so a tree
is JSON-serializable. A label is the tag followed by the first class, or by the id if there is none.
"""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Elements nested deeper than this are flattened into their ancestor; their text is kept.
MAX_DEPTH = 100

# Tags grouped by their HTML semantics.
FLOW_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption section".split()
)
_BLOCK_TAGS = FLOW_TAGS | frozenset(
    "div article main header footer nav aside form fieldset address center details summary dialog"
    " hgroup menu table caption thead tbody tfoot tr td th hr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
_HIDDEN_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object audio video"
    " button select textarea label nav aside footer dialog menu".split()
)
# Maps a start tag to (open tags it implicitly closes, tags that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "a": ({"a"}, _BLOCK_TAGS),
}

# Class, id and role keywords that mark non-article content, which may vary between pages.
_ADVERT_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo".split()
)
_HEADER_NAMES = frozenset("header masthead banner".split())
_BOILERPLATE_NAMES = _ADVERT_NAMES | frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination footer contentinfo sidebar"
    " complementary widget related recommended share sharing social newsletter subscribe form"
    " search cookie cookies consent notice alert dialog modal popup"
    " comment comments replies".split()
)
_ARTICLE_NAMES = frozenset("article main entry post story".split())

_NAME_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_GENERATED_NAME_PATTERN = re.compile(r"[a-zA-Z]*\d+[a-zA-Z][a-zA-Z\d]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def parse(html: str) -> list:
    """Parse a page into a tree, dropping content that is marked up as hidden or boilerplate."""
    builder = _TreeBuilder()
    builder.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    builder.close()
    return builder.finish()


def is_block(node: list) -> bool:
    return isinstance(node[1], int)


def get_tag(label: str) -> str:
    return label.partition(" ")[0]


def normalize_label(label: str) -> str:
    """Strip numbers and generated identifiers from a label, since they may vary between pages."""
    return " ".join([get_tag(label), *_tokenize_attributes(label.partition(" ")[2])])


class _OpenElement(NamedTuple):
    """An element that is not yet closed. ``children`` belongs to its nearest block element."""

    tag: str
    children: list
    names: frozenset = frozenset()
    is_unseen: bool = False
    in_link: bool = False
    in_article: bool = False


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self._open = [_OpenElement("body", [])]
        self._too_deep = Counter()
        self._text, self._link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _IMPLIED_END_TAGS:
            self._end_nearest(*_IMPLIED_END_TAGS[tag])
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._end_nearest({"p"}, _BLOCK_TAGS | _HIDDEN_TAGS)
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            return
        if len(self._open) < MAX_DEPTH + (tag in _HIDDEN_TAGS):
            self._begin(tag, {name: value or "" for name, value in attrs})
        else:
            self._too_deep[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._too_deep[tag]:
            self._too_deep[tag] -= 1
        elif tag not in _DOCUMENT_TAGS:
            self._end_nearest({tag}, ())

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._text.append(data)
            self._link_chars += len(data.strip()) if self._open[-1].in_link else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do; the base class may raise an error."""
        return self.parse_bogus_comment(start, report)

    def finish(self) -> list:
        self._end_from(1)
        self._end_block()
        return ["body", self._open[0].children]

    def _begin(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        classes = attributes.get("class", "").split()
        element_id = attributes.get("id", "")
        names = frozenset(
            [
                tag,
                *_tokenize_attributes(*classes, element_id, attributes.get("role", "")),
            ]
        )
        is_hidden = (
            parent.is_unseen
            or tag in _HIDDEN_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
            or (tag not in _BLOCK_TAGS and not names.isdisjoint(_ADVERT_NAMES))
        )
        children = parent.children
        if tag in _BLOCK_TAGS and not is_hidden:
            children = []
            parent.children.append(
                [" ".join([tag, *classes, *element_id.split()][:2]), children]
            )
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        in_article = parent.in_article or not names.isdisjoint(_ARTICLE_NAMES)
        self._open.append(
            _OpenElement(tag, children, names, is_hidden, in_link, in_article)
        )

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self._open[-1].children.append([text, min(self._link_chars, len(text))])
        self._text, self._link_chars = [], 0

    def _end_nearest(self, tags: set[str], stop_tags) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                self._end_from(depth)
                return
            if self._open[depth].tag in stop_tags:
                return

    def _end_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open[-1]
            if element.tag in _BLOCK_TAGS and not element.is_unseen:
                self._end_block()
                element.children[:] = _strip_boilerplate(element)
            self._open.pop()
        if len(self._open) < MAX_DEPTH:
            self._too_deep.clear()


def _tokenize_attributes(*values: str) -> list[str]:
    """Split attribute values into words, dropping numbers and generated ids such as ``4f3ad9``."""
    return [
        word.lower()
        for word in _NAME_PATTERN.findall(
            _GENERATED_NAME_PATTERN.sub("", " ".join(values))
        )
    ]


def _strip_boilerplate(element: _OpenElement) -> list:
    """Return the children to keep, based on the element's tag, classes, id and role.

    An article's header keeps its headline. A wrapper such as ``has-sidebar`` or a page-wide form
    is not treated as boilerplate if it contains a headline or the main element.
    """
    if element.tag in ("h1", "main"):
        return element.children
    if not element.names.isdisjoint(_HEADER_NAMES):
        if _find_descendants(element.children, {"article", "main"}):
            return element.children
        return _find_descendants(element.children, {"h1"}) if element.in_article else []
    is_boilerplate = not element.names.isdisjoint(_BOILERPLATE_NAMES)
    if is_boilerplate and not _find_descendants(element.children, {"h1", "main"}):
        return []
    return element.children


def _find_descendants(nodes: list, tags: set[str]) -> list:
    matches = []
    for node in nodes:
        if not is_block(node):
            matches += (
                [node] if get_tag(node[0]) in tags else _find_descendants(node[1], tags)
            )
    return matches
