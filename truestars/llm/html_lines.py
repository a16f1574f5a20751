"""Parse a page into text lines and their enclosing elements using `html.parser`.

Lines are split at block boundaries, so minified and pretty-printed pages produce the same lines.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

from truestars.llm.html_hints import CONTENT_NAME, FULL, markup_weight

# Tags grouped by structural role.
CONTAINERS = frozenset(
    "article aside body center dialog div footer form header html main nav section td".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE = HEADINGS | frozenset("blockquote dd dt li p pre".split())
_OTHER_BLOCKS = (
    "address caption details dl fieldset figcaption figure ol summary table th tr ul"
)
_BLOCK_TAGS = CONTAINERS | PROSE | frozenset(_OTHER_BLOCKS.split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe label noscript object script select style svg template "
    "textarea title video".split()
)
# Excluded from tag counts: these only subdivide a list, table or verse that is scored as a whole.
_SEPARATOR_TAGS = frozenset("br dd dt li tbody td tfoot th thead tr".split())
# Markup inside these is presentational, so it does not affect how their text is scored.
_CODE_AND_FIGURE_TAGS = ("code", "figure", "pre")

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, _BLOCK_TAGS),
}


@dataclass(eq=False)
class Element:
    """An HTML element spanning lines [`start`, `stop`), with state inherited from its ancestors.

    `form` is a structure id shared by containers with the same nesting, tag and classes. `credit`
    is the weight of the element's own markup, and `marked` is its nearest down-weighted ancestor.
    """

    tag: str
    classes: str = ""
    start: int = 0
    stop: int = 0
    container: "Element | None" = None
    article: "Element | None" = None
    main: "Element | None" = None
    marked: "Element | None" = None
    form: int = 0
    credit: float = FULL
    block: str = ""
    unseen: bool = False
    in_link: bool = False
    in_exhibit: bool = False

    def holds(self, line_idx: int) -> bool:
        """Return whether the element contains the line at this index."""
        return self.start <= line_idx < self.stop


@dataclass
class Line:
    """Text between block boundaries, with its location and the tag count since the previous line.

    `marked` is the nearest down-weighted element that encloses all of the text.
    """

    text: str
    link_chars: int
    has_own_words: bool
    tags: int
    block: str
    container: Element
    marked: Element | None

    @property
    def own_chars(self) -> int:
        """The text length, minus a penalty for link text."""
        return max(len(self.text) - 2 * self.link_chars, 0)

    @property
    def is_heading(self) -> bool:
        """Whether the line is a heading of any level."""
        return self.block in HEADINGS


class Page(NamedTuple):
    """A parsed page: its <title>, visible text lines, containers and down-weighted elements."""

    title: str
    lines: list[Line]
    containers: list[Element]
    marked: list[Element]


def parse_page(html: str) -> Page:
    """Parse an HTML page in a single pass."""
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    return parser.page._replace(title=" ".join("".join(parser.title).split()))


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.title: list[str] = []
        self.page = Page("", [], [], [])
        self._open = [Element("")]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._forms: dict[tuple, int] = {}
        self._pieces: list[tuple[str, Element]] = []
        self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self._end_line()
        elif tag not in _VOID_TAGS:
            self._close_implied(tag)
            if tag in _BLOCK_TAGS:
                self._end_line()
            self._enter(
                _create_child(
                    self._open[-1], tag, {name: value or "" for name, value in attrs}
                )
            )
        self._count(tag)

    def handle_endtag(self, tag: str) -> None:
        if self._depths[tag]:
            self._count(tag)
            self._close_from(self._depths[tag][-1])
        elif tag in _BLOCK_TAGS or tag == "br":
            self._end_line()

    def handle_data(self, data: str) -> None:
        if self._open[-1].tag == "title":
            self.title.append(data)
        elif not self._open[-1].unseen:
            self._pieces.append((data, self._open[-1]))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as browsers do. The inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        for element in self._open:
            element.stop = len(self.page.lines)

    def _count(self, tag: str) -> None:
        current = self._open[-1]
        is_excluded = current.unseen or current.in_exhibit or tag in _SEPARATOR_TAGS
        self._tags = 0 if tag == "body" else self._tags + (not is_excluded)

    def _enter(self, element: Element) -> None:
        element.start = len(self.page.lines)
        self._depths[element.tag].append(len(self._open))
        self._open.append(element)
        if element.credit < FULL:
            self.page.marked.append(element)
        if element.tag in CONTAINERS:
            self.page.containers.append(element)
            # Table cells are part of the surrounding text, so they inherit its structure id.
            if element.tag != "td":
                structure_key = element.form, element.tag, element.classes
                element.form = self._forms.setdefault(
                    structure_key, len(self._forms) + 1
                )

    def _close_implied(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and self._open[-1].block == "p":
            self._close_from(self._depths["p"][-1])
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            if (depth := self._innermost(tags_to_close)) and depth > self._innermost(
                scope_tags
            ):
                self._close_from(depth)

    def _innermost(self, tags: frozenset[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_line()
            element = self._open.pop()
            element.stop = len(self.page.lines)
            self._depths[element.tag].pop()

    def _end_line(self) -> None:
        if visible := [(data, parent) for data, parent in self._pieces if data.strip()]:
            current = self._open[-1]
            marked = {_nearest_marked(parent) for _, parent in visible}
            non_link_text = "".join(
                data for data, parent in visible if not parent.in_link
            )
            line = Line(
                text=" ".join("".join(data for data, _ in self._pieces).split()),
                link_chars=sum(
                    len(" ".join(d.split())) for d, parent in visible if parent.in_link
                ),
                has_own_words=any(map(str.isalpha, non_link_text)),
                tags=self._tags,
                block=current.block,
                container=_nearest_container(current),
                marked=(
                    marked.pop() if len(marked) == 1 else _nearest_marked_block(current)
                ),
            )
            self.page.lines.append(line)
            self._tags = 0
        self._pieces.clear()


def _nearest_container(element: Element) -> Element:
    return element if element.tag in CONTAINERS else element.container or element


def _nearest_marked(element: Element) -> Element | None:
    return element if element.credit < FULL else element.marked


def _nearest_marked_block(element: Element) -> Element | None:
    marked = _nearest_marked(element)
    while marked and marked.tag not in _BLOCK_TAGS:
        marked = marked.marked
    return marked


def _create_child(parent: Element, tag: str, attributes: dict[str, str]) -> Element:
    element = Element(
        tag,
        "" if tag == "section" else attributes.get("class", ""),
        container=_nearest_container(parent),
        article=parent.article,
        main=parent.main,
        marked=_nearest_marked(parent),
        form=parent.form,
        block=tag if tag in _BLOCK_TAGS else parent.block,
        unseen=parent.unseen or tag in _IGNORED_TAGS or _is_hidden(tag, attributes),
        in_link=parent.in_link or (tag == "a" and "href" in attributes),
        in_exhibit=parent.in_exhibit or tag in _CODE_AND_FIGURE_TAGS,
    )
    if tag == "article" or (
        attributes.get("itemprop") == "articleBody" and not parent.article
    ):
        element.article = element
    if "main" in (tag, attributes.get("role")):
        element.main = element
    if not (parent.in_exhibit or tag in HEADINGS):
        is_content_header = tag == "header" and _is_in_content(element)
        element.credit = markup_weight(
            tag, attributes, bool(parent.article), is_content_header
        )
    return element


def _is_in_content(element: Element) -> bool:
    class_match = CONTENT_NAME.search(f"{element.classes} {element.container.classes}")
    return (
        bool(element.article or element.main or class_match)
        or element.container.tag == "section"
    )


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    # Treat a hidden <body> or <html> as visible, since a script reveals it after the page loads.
    if not attributes or tag in ("body", "html"):
        return False
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
