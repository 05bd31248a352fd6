"""Extract all visible text from web pages, laid out as a text browser would render it."""

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, zip_longest
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.columns import null_to_empty
from touchline.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    TABLE_PART_TAGS,
    Element,
    TreeBuilder,
)
from touchline.llm.text_batches import map_texts, append_columns
from touchline.operators.batches import Batches

# Block elements that browsers render with a margin, and other elements that start a new line.
BLANK_LINE_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
LINE_BREAK_TAGS = BLOCK_TAGS | TABLE_PART_TAGS | {"option", "textarea"}
BLOCK_DISPLAYS = frozenset({"block", "flex", "grid", "list-item", "table", "table-row"})
INDENTED_TAGS = frozenset({"blockquote", "dd"})
INDENT = "  "
BULLET = "* "

COLUMN_GAP = 2
# Wider cells overflow instead of widening the whole column. They are never truncated.
MAX_COLUMN_WIDTH = 60
MAX_PADDING = 240
MAX_COLUMN_SPAN = 100

WHITESPACE_PATTERN = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
NUMBER_PATTERN = re.compile(r"\s*(-?[0-9]{1,9})")


def extract_text(pages_df: DataFrame) -> DataFrame:
    """Extract ``title``, ``text`` and ``n_chars`` for each ``page_id, url, html`` row.

    Block elements get their own lines, paragraphs are separated by blank lines, list items are
    bulleted or numbered, and table cells are aligned. All visible text is kept, including navigation.

    Null or empty HTML yields empty text, and a missing title yields null. Malformed or truncated
    markup is parsed on a best-effort basis. Null ids and duplicate rows are preserved, extra
    columns are ignored, and empty input produces empty output.
    """

    def render_batches(batches: Batches) -> Batches:
        for batch in batches:
            titles, texts = zip(
                *map(render_page, batch["text"].to_pylist()), strict=True
            )
            text_type = batch["text"].type
            yield append_columns(
                batch.drop_columns("text"),
                title=pa.array(titles, text_type),
                text=pa.array(texts, text_type),
            )

    html_df = pages_df.select("page_id", "url", null_to_empty("html").alias("text"))
    rendered_df = map_texts(html_df, render_batches, "title string, text string")
    return rendered_df.withColumn("n_chars", F.length("text").cast("long"))


def render_page(html: str) -> tuple[str | None, str]:
    """Return the title and rendered text of a page."""
    tree, flow = TreeBuilder(html), TextFlow()
    flow.add_children(tree.root)
    return tree.title, "\n".join(flow.finish())


class TableCell(NamedTuple):
    """The rendered lines of a table cell spanning columns ``start`` to ``stop`` (exclusive)."""

    start: int
    stop: int
    lines: list[str]


class TextFlow:
    """Accumulates the rendered lines of a page or a single table cell."""

    def __init__(self) -> None:
        self._lines: list[str] = []
        self._line: list[str] = []
        self._indent = self._lead = ""
        self._wants_space = self._wants_blank_line = False
        self._numbering: list[tuple[int, int] | None] = []

    def add_children(self, parent: Element) -> None:
        """Render all children of an element."""
        for child in parent.children:
            self._add(child, parent)

    def finish(self) -> list[str]:
        """Flush the current line and return all lines, dropping trailing blank ones."""
        self._break(1)
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines

    def _add(self, node: Element | str, parent: Element) -> None:
        if isinstance(node, str):
            self._add_text(node, parent.preformatted)
            return
        spacing = self._spacing(node)
        self._break(spacing)
        if node.tag == "br":
            self._end_line()
        elif node.tag == "table":
            self._add_table(node)
        elif node.tag in LIST_TAGS:
            self._numbering.append(_numbering(node))
            self.add_children(node)
            self._numbering.pop()
        elif node.tag == "li" and spacing:
            self._add_indented(node, self._next_marker(node))
        elif node.tag in INDENTED_TAGS and spacing:
            self._add_indented(node, INDENT)
        else:
            self.add_children(node)
        self._break(spacing)

    def _spacing(self, element: Element) -> int:
        """Return the spacing around an element: 0 for inline, 1 for a line break, 2 for a blank line."""
        if element.display.startswith("inline"):
            return 0
        if element.tag in BLANK_LINE_TAGS and not (
            element.tag in LIST_TAGS and self._numbering
        ):
            return 2
        return int(element.tag in LINE_BREAK_TAGS or element.display in BLOCK_DISPLAYS)

    def _add_text(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, remainder = text.split("\n")
            for line in complete_lines:
                self._write(line)
                self._end_line()
            self._write(remainder)
        else:
            text = WHITESPACE_PATTERN.sub(" ", text)
            self._wants_space |= text.startswith(" ")
            self._write(text.strip(" "))
            self._wants_space |= text.endswith(" ")

    def _add_indented(self, element: Element, marker: str) -> None:
        outer_indent = self._indent
        self._indent, self._lead = outer_indent + " " * len(marker), self._lead + marker
        self.add_children(element)
        self._indent, self._lead = outer_indent, self._lead[: len(outer_indent)]

    def _next_marker(self, item: Element) -> str:
        if not self._numbering or self._numbering[-1] is None:
            return BULLET
        number, step = self._numbering[-1]
        number = _parse_int_attribute(item, "value", number)
        self._numbering[-1] = number + step, step
        return f"{number}. "

    def _add_table(self, table: Element) -> None:
        rows, occupied_until_row = [], Counter()
        for row_index, row in enumerate(self._parts(table, {"tr"})):
            cells, column = [], 0
            for cell in self._parts(row, CELL_TAGS):
                while occupied_until_row[column] > row_index:
                    column += 1
                stop = column + min(
                    max(_parse_int_attribute(cell, "colspan", 1), 1), MAX_COLUMN_SPAN
                )
                for spanned_column in range(column, min(stop, MAX_PADDING)):
                    occupied_until_row[spanned_column] = (
                        row_index + _parse_int_attribute(cell, "rowspan", 1)
                    )
                cell_flow = TextFlow()
                cell_flow.add_children(cell)
                cells.append(TableCell(column, stop, cell_flow.finish()))
                column = stop
            rows.append(cells)
        self._break(1)
        for line in _align_columns(rows):
            self._write(line)
            self._end_line()

    def _parts(self, parent: Element, tags: set[str]) -> Iterator[Element]:
        """Yield a table's rows or cells, rendering captions and misplaced content above the table."""
        for child in parent.children:
            if isinstance(child, Element) and child.tag in tags:
                yield child
            elif isinstance(child, Element) and child.tag in ROW_GROUP_TAGS:
                yield from self._parts(child, tags)
            else:
                self._add(child, parent)

    def _write(self, text: str) -> None:
        if not text:
            return
        if not self._line:
            if self._wants_blank_line and self._lines and self._lines[-1]:
                self._lines.append("")
            self._line, self._lead = [self._lead], self._indent
        elif self._wants_space:
            self._line.append(" ")
        self._line.append(text)
        self._wants_space = self._wants_blank_line = False

    def _break(self, spacing: int) -> None:
        if spacing and self._line:
            self._end_line()
        self._wants_blank_line |= spacing > 1

    def _end_line(self) -> None:
        line = "".join(self._line).replace("\xa0", " ").rstrip()
        if line or self._lines:
            self._lines.append(line)
        self._line = []


def _align_columns(rows: list[list[TableCell]]) -> Iterator[str]:
    """Yield the lines of a table, padded so that each column is left-aligned."""
    rows = [[cell for cell in row if cell.lines] for row in rows]
    cells = sorted(
        (cell for row in rows for cell in row), key=lambda cell: cell.stop - cell.start
    )
    widths = [0] * max((cell.stop for cell in cells), default=0)
    for start, stop, lines in cells:
        required_width = (
            min(max(map(_display_width, lines)), MAX_COLUMN_WIDTH) + COLUMN_GAP
        )
        widths[stop - 1] += max(0, required_width - sum(widths[start:stop]))
    column_offsets = [0, *accumulate(widths)]

    for row in rows:
        for texts in zip_longest(*(cell.lines for cell in row)):
            line, position = [], 0
            for cell, text in zip(row, texts, strict=True):
                if text:
                    padding = max(
                        column_offsets[cell.start] - position, COLUMN_GAP if line else 0
                    )
                    line += " " * min(padding, MAX_PADDING), text
                    position += padding + _display_width(text)
            yield "".join(line)


def _display_width(text: str) -> int:
    """Return the number of columns the text occupies in a monospace font."""
    if text.isascii():
        return len(text)
    base_characters = (
        character for character in text if not unicodedata.combining(character)
    )
    return sum(
        1 + (unicodedata.east_asian_width(character) in "WF")
        for character in base_characters
    )


def _numbering(list_element: Element) -> tuple[int, int] | None:
    """Return the start number and step of an ordered list, or None for other lists."""
    if list_element.tag != "ol":
        return None
    if "reversed" not in list_element.attributes:
        return _parse_int_attribute(list_element, "start", 1), 1
    item_count = sum(
        isinstance(child, Element) and child.tag == "li"
        for child in list_element.children
    )
    return _parse_int_attribute(list_element, "start", item_count), -1


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = NUMBER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
