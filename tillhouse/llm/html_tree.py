"""Parses real-world HTML into an element tree, inferring omitted tags."""

from __future__ import annotations

from collections.abc import Container
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("tbody tfoot thead".split())
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "colgroup", "tr"}
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | TABLE_PART_TAGS
    | frozenset(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
        header hgroup hr legend li main nav p pre search section summary table""".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small span strike strong tt u".split()
)
_SCOPE_TAGS = CELL_TAGS | {"button", "caption", "object", "table", "template"}
_ITEM_SCOPE_TAGS = (BLOCK_TAGS | _SCOPE_TAGS) - {"address", "div", "p"}

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, BLOCK_TAGS),
    "li": ({"li"}, _ITEM_SCOPE_TAGS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _ITEM_SCOPE_TAGS)),
    **dict.fromkeys(("option", "optgroup"), ({"option"}, {"select"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
}

# Elements nested deeper than this become siblings, as in browsers; their text is preserved.
_MAX_DEPTH = 128


@dataclass(slots=True)
class Element:
    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


class TreeBuilder(HTMLParser):
    """Parses one page into ``root``, recording its title and style elements in ``title`` and ``styles``.

    The html, head and body tags do not open elements, since head content is invisible wherever it appears.
    Attributes of the html tag are stored on ``page``, and those of the body tag on ``root``.
    """

    def __init__(self, html: str):
        super().__init__()
        self.page = Element("html")
        self.root = Element("body")
        self.title: Element | None = None
        self.styles: list[Element] = []
        self._open = [self.root]
        self.feed(html.replace("\r\n", "\n").replace("\0", ""))
        # Unparsed input starting with "<" is a truncated tag or comment, so do not flush it as text.
        if not self.rawdata.startswith("<"):
            self.close()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in ("body", "head", "html"):
            self._end({"noscript", "title"}, BLOCK_TAGS)
            if target := {"html": self.page, "body": self.root}.get(tag):
                target.attributes = dict(reversed(attributes)) | target.attributes
            return
        if tag in TABLE_PART_TAGS:
            self._make_room_in_table(tag)
        elif tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._end({"p", "title"}, _SCOPE_TAGS)
        if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
            self._open.pop()
        element = self._start(Element(tag, dict(reversed(attributes))))
        if tag == "style":
            self.styles.append(element)
        elif tag == "title" and self.title is None:
            self.title = element

    def handle_startendtag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        self.handle_starttag(tag, attributes)
        if tag not in _VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self._start(Element("br"))
        elif tag == "table" or tag in TABLE_PART_TAGS:
            self._end({tag}, {"table"})
        elif tag in BLOCK_TAGS:
            boundary_tags = _SCOPE_TAGS | LIST_TAGS if tag == "li" else _SCOPE_TAGS
            if (
                not self._end(
                    HEADING_TAGS if tag in HEADING_TAGS else {tag}, boundary_tags
                )
                and tag == "p"
            ):
                self._open[-1].children.append(Element("p"))
        elif tag not in _FORMATTING_TAGS:
            self._end({tag}, ())
        elif not self._end({tag}, BLOCK_TAGS) and (
            depth := self._depth_of({tag}, _SCOPE_TAGS)
        ):
            # Closing a formatting element from inside a nested block leaves that block open.
            del self._open[depth]

    def handle_data(self, data: str) -> None:
        self._open[-1].children.append(data)

    def _start(self, element: Element) -> Element:
        del self._open[_MAX_DEPTH:]
        self._open[-1].children.append(element)
        if element.tag not in _VOID_TAGS:
            self._open.append(element)
        return element

    def _depth_of(self, tags: Container[str], boundary_tags: Container[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is found before a boundary tag."""
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                return depth
            if self._open[depth].tag in boundary_tags:
                break
        return 0

    def _end(self, tags: Container[str], boundary_tags: Container[str]) -> bool:
        if depth := self._depth_of(tags, boundary_tags):
            del self._open[depth:]
        return bool(depth)

    def _make_room_in_table(self, tag: str) -> None:
        """Close any elements still open inside a table part's parent, and open any missing parents."""
        parents = {
            "table",
            *(ROW_GROUP_TAGS if tag in CELL_TAGS or tag == "tr" else ()),
            *(["tr"] if tag in CELL_TAGS else ()),
        }
        if depth := self._depth_of(parents, {"template"}):
            del self._open[depth + 1 :]
        else:
            self._start(Element("table"))
        if tag in CELL_TAGS and self._open[-1].tag != "tr":
            self._start(Element("tr"))
