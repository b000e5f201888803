"""Renders HTML pages as plain text, preserving their visual layout.

All visible text is kept, including navigation and footers. Blocks start new lines, paragraphs and headings
are separated by a blank line, list items get markers and indentation, and table cells are aligned in columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Set
from dataclasses import dataclass
from itertools import accumulate
from string import ascii_lowercase
from typing import NamedTuple
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm import execution
from tillhouse.llm.html_style import Path, StyleSheet, build_element_path
from tillhouse.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    TreeBuilder,
)
from tillhouse.llm.text import to_python_strings

# Elements whose content browsers do not render, and block elements that have a default margin.
_NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist desc iframe noembed noframes noscript rp script style template title video".split()
)
_MARGIN_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)

# Input types whose value is not rendered as text.
_NON_TEXT_INPUT_TYPES = frozenset(
    "checkbox color file hidden image password radio range".split()
)

# Roman numerals, including the subtractive pairs.
_ROMAN_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)

# Cells wider than this overflow their column, so one long cell does not pad every other row to its width.
_MAX_COLUMN_WIDTH = 80
_MAX_SPAN = 100
_COLUMN_GAP = 2

_WHITESPACE_PATTERN = re.compile(r"[ \t\n\r\f]{2,}|[\t\n\r\f]")


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``title`` and visible ``text`` columns extracted from ``html``, replacing them if they exist.

    Excludes scripts, styles, comments, fallback content, closed dialogs and details, and anything hidden
    by the ``hidden`` attribute, an inline style, or the page's style sheets (see ``html_style``).
    Malformed markup is repaired, never rejected. Null or empty HTML yields empty text, and a missing
    title yields null. Pages are rendered independently, so no shuffle is needed.
    """
    rendered = execution.map_texts(
        pages, "html", _render_batch, "title STRING, text STRING"
    )
    return pages.withColumns({"title": rendered["title"], "text": rendered["text"]})


def render(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of one HTML page."""
    tree = TreeBuilder(html)
    title = " ".join(_get_direct_text(tree.title).split()) if tree.title else None
    sheets = (
        _get_direct_text(sheet)
        for sheet in tree.styles
        if sheet.attributes.get("media") != "print"
    )
    body_context = _RenderContext(build_element_path(tree.page, tree.root))
    return title, "\n".join(
        _Renderer(StyleSheet("".join(sheets))).lines(tree.root.children, body_context)
    )


def _render_batch(column: pa.Array) -> pa.StructArray:
    return pa.array(
        map(render, to_python_strings(column)),
        pa.struct({"title": pa.string(), "text": pa.string()}),
    )


def _get_direct_text(element: Element) -> str:
    return "".join(child for child in element.children if isinstance(child, str))


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute) or "")
    return int(match[1]) if match else default


def _display_width(text: str) -> int:
    if text.isascii():
        return len(text)
    return sum(
        0 if combining(character) else 1 + (east_asian_width(character) in "WF")
        for character in text
    )


@dataclass
class _ListCounter:
    """Tracks an ordered list's next item ``number`` and its numbering ``type``."""

    number: int
    step: int
    type: str

    def next_marker(self, item: Element) -> str:
        number = _get_int_attribute(item, "value", self.number)
        self.number, numeral = number + self.step, ""
        if self.type in ("a", "A"):
            while number > 0:
                number, letter_idx = divmod(number - 1, len(ascii_lowercase))
                numeral = ascii_lowercase[letter_idx] + numeral
        elif self.type in ("i", "I") and 0 < number < 4000:
            for symbol, value in _ROMAN_NUMERALS.items():
                repeats, number = divmod(number, value)
                numeral += symbol * repeats
        return f"{(numeral.upper() if self.type.isupper() else numeral) or number}. "


class _RenderContext(NamedTuple):
    """Rendering state that an element inherits from its ancestors."""

    path: Path
    visible: bool = True
    preformatted: bool = False
    in_item: bool = False
    counter: _ListCounter | None = None


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


class _TextFlow:
    """Line buffer that collapses whitespace and the margins of adjacent blocks."""

    def __init__(self) -> None:
        self._lines: list[str] = []
        self._pieces: list[str] = []
        self._margin = False

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._pieces.append(line)
                self.break_line()
        else:
            text = _WHITESPACE_PATTERN.sub(" ", text)
            if not self._pieces or self._pieces[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._pieces.append(text)

    def break_line(self) -> None:
        line, self._pieces = "".join(self._pieces).replace("\xa0", " ").rstrip(), []
        if line or self._lines and not self._margin:
            self.add_lines([line])

    def end_block(self, has_margin: bool) -> None:
        if self._pieces:
            self.break_line()
        self._margin |= has_margin

    def add_lines(self, lines: list[str]) -> None:
        if lines:
            if self._margin and self._lines and self._lines[-1]:
                self._lines.append("")
            self._lines += lines
            self._margin = False

    def finish(self) -> list[str]:
        self.end_block(False)
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines


class _Renderer:
    def __init__(self, sheet: StyleSheet):
        self._sheet = sheet

    def lines(self, nodes: list[Element | str], context: _RenderContext) -> list[str]:
        flow = _TextFlow()
        self._write(nodes, flow, context)
        return flow.finish()

    def _style(
        self, element: Element, context: _RenderContext
    ) -> tuple[str, _RenderContext]:
        """Resolve an element's ``display`` value and the render context for its children."""
        tag, attributes = element.tag, element.attributes
        if (
            tag in _NON_RENDERED_TAGS
            or "hidden" in attributes
            or tag == "dialog"
            and "open" not in attributes
        ):
            return "none", context
        style, path = self._sheet.style(element, context.path)
        if path is not context.path:
            context = context._replace(path=path)
        if style.get("visibility") in ("visible", "hidden", "collapse"):
            context = context._replace(visible=style["visibility"] == "visible")
        if "white-space" in style or tag in ("pre", "textarea"):
            context = context._replace(
                preformatted=style.get("white-space", "pre").startswith("pre")
            )
        return (
            style.get(
                "display", "block" if tag in BLOCK_TAGS or tag == "option" else "inline"
            ),
            context,
        )

    def _write(
        self, nodes: list[Element | str], flow: _TextFlow, context: _RenderContext
    ) -> None:
        for node in nodes:
            if isinstance(node, str):
                flow.write(node if context.visible else " ", context.preformatted)
                continue
            display, child_context = self._style(node, context)
            if display == "none":
                continue
            if node.tag == "br":
                flow.break_line()
            elif node.tag == "input":
                if (
                    node.attributes.get("type") or ""
                ).lower() not in _NON_TEXT_INPUT_TYPES:
                    self._write(
                        [f" {node.attributes.get('value') or ''} "], flow, child_context
                    )
            elif display.startswith("inline") or display == "contents":
                self._write(node.children, flow, child_context)
            else:
                has_margin = node.tag in _MARGIN_TAGS and not (
                    context.in_item and node.tag in LIST_TAGS
                )
                flow.end_block(has_margin)
                self._write_block(node, flow, child_context)
                flow.end_block(has_margin)

    def _write_block(
        self, element: Element, flow: _TextFlow, context: _RenderContext
    ) -> None:
        tag, children = element.tag, element.children
        if tag == "table":
            flow.add_lines(self._table(element, context))
        elif tag == "li":
            marker = context.counter.next_marker(element) if context.counter else "* "
            flow.add_lines(
                _indent_lines(
                    self.lines(children, context._replace(in_item=True)), marker
                )
            )
        elif tag in ("blockquote", "dd"):
            flow.add_lines(_indent_lines(self.lines(children, context), "  "))
        elif tag in LIST_TAGS:
            counter = self._counter(element, context) if tag == "ol" else None
            self._write(children, flow, context._replace(counter=counter))
        elif tag == "details" and "open" not in element.attributes:
            self._write(
                [child for child in children if getattr(child, "tag", "") == "summary"][
                    :1
                ],
                flow,
                context,
            )
        else:
            self._write(children, flow, context)

    def _counter(self, element: Element, context: _RenderContext) -> _ListCounter:
        start, step = 1, 1
        if "reversed" in element.attributes:
            items = (
                child for child in element.children if getattr(child, "tag", "") == "li"
            )
            start = sum(self._style(item, context)[0] != "none" for item in items)
            step = -1
        return _ListCounter(
            _get_int_attribute(element, "start", start),
            step,
            element.attributes.get("type") or "1",
        )

    def _parts(
        self,
        parent: Element,
        tags: Set[str],
        context: _RenderContext,
        preamble: _TextFlow,
    ) -> Iterator[tuple[Element, _RenderContext]]:
        """Yield the displayed rows of a table or cells of a row, each with its render context.

        Captions and misplaced content are written to ``preamble``, which is rendered above the table.
        """
        for child in parent.children:
            if isinstance(child, str) or child.tag not in tags | ROW_GROUP_TAGS:
                self._write([child], preamble, context)
                continue
            display, child_context = self._style(child, context)
            if display != "none":
                yield from (
                    [(child, child_context)]
                    if child.tag in tags
                    else self._parts(child, tags, child_context, preamble)
                )

    def _table(self, table: Element, context: _RenderContext) -> list[str]:
        preamble, rows = _TextFlow(), []
        next_free_row: dict[int, int] = {}
        for row_idx, (row, row_context) in enumerate(
            self._parts(table, {"tr"}, context, preamble)
        ):
            cells, column = [], 0
            for cell, cell_context in self._parts(
                row, CELL_TAGS, row_context, preamble
            ):
                while next_free_row.get(column, 0) > row_idx:
                    column += 1
                colspan, rowspan = (
                    min(max(_get_int_attribute(cell, name, 1), 1), _MAX_SPAN)
                    for name in ("colspan", "rowspan")
                )
                cells.append(
                    _Cell(column, colspan, self.lines(cell.children, cell_context))
                )
                next_free_row.update(
                    dict.fromkeys(range(column, column + colspan), row_idx + rowspan)
                )
                column += colspan
            rows.append(cells)
        return preamble.finish() + list(
            _align_columns(rows, max(next_free_row, default=-1) + 1)
        )


def _indent_lines(lines: list[str], marker: str) -> list[str]:
    return [
        line and (" " * len(marker) if line_idx else marker) + line
        for line_idx, line in enumerate(lines)
    ]


def _align_columns(rows: list[list[_Cell]], num_columns: int) -> Iterator[str]:
    """Yield the lines of a table, padded so that the cells in each column are left-aligned."""
    widths = [0] * num_columns
    for cell in sorted(
        (cell for row in rows for cell in row if cell.lines), key=lambda cell: cell.span
    ):
        min_width = (
            min(max(map(_display_width, cell.lines)), _MAX_COLUMN_WIDTH) + _COLUMN_GAP
        )
        widths[cell.column + cell.span - 1] += max(
            0, min_width - sum(widths[cell.column : cell.column + cell.span])
        )
    column_offsets = [0, *accumulate(widths)]
    for row in rows:
        line_idx = 0
        while row := [cell for cell in row if line_idx < len(cell.lines)]:
            fragments, position = [], 0
            for cell in row:
                if text := cell.lines[line_idx]:
                    padding = max(
                        column_offsets[cell.column] - position,
                        _COLUMN_GAP if fragments else 0,
                    )
                    fragments.append(" " * padding + text)
                    position += padding + _display_width(text)
            yield "".join(fragments)
            line_idx += 1
