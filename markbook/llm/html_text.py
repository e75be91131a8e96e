"""Extract all visible text from web pages, formatted as in a text-mode browser.

Block elements start new lines, and paragraphs are separated by blank lines. List items get markers and hanging
indents, and table cells are aligned in columns. Pages are processed independently, so no shuffle is needed.
"""

import re
from itertools import accumulate
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from markbook.llm.html_tree import (
    CELL_TAGS,
    LIST_TAGS,
    PARAGRAPH_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse,
)
from markbook.llm.texts import decode_texts, prepare_text_for_arrow

# Rows that exceed either limit are treated as page layout rather than data, and their cells are rendered as blocks.
MAX_CELL_WIDTH, MAX_COLUMNS = 80, 64
COLUMN_SEPARATOR = " | "

WHITE_SPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")


def extract_text(pages: DataFrame) -> DataFrame:
    """Add a `text` column with all visible text in `html`, or an empty string if the page is null or has none.

    Malformed markup is repaired as in a browser and never raises an error. Duplicate rows are preserved.
    """

    @arrow_udf("string")
    def render_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            map(render, decode_texts(html_batch)), pa.string(), size=len(html_batch)
        )

    return pages.withColumn("text", render_batch(prepare_text_for_arrow(pages, "html")))


def render(html: str) -> str:
    return "\n".join(
        _render_lines(
            parse(html.removeprefix("\ufeff").replace("\r\n", "\n").replace("\0", ""))
        )
    )


def _render_lines(element: Element, in_list: bool = False) -> list[str]:
    flow = _TextFlow(in_list)
    flow.add_children(element)
    flow.end_block(False)
    while flow.lines and not flow.lines[-1]:
        flow.lines.pop()
    return flow.lines


class _TextFlow:
    """Accumulates inline content into lines of text, collapsing the margins of adjacent blocks."""

    def __init__(self, in_list: bool):
        self.in_list = in_list
        self.lines = []
        self.line = []
        self.margin = False
        self.numbers = []

    def add_children(self, element: Element) -> None:
        for child in element.children:
            if not isinstance(child, str):
                self.add_element(child)
            elif element.preformatted:
                first_line, *remaining_lines = child.split("\n")
                self.line += [first_line] * bool(first_line)
                for line in remaining_lines:
                    self.end_line()
                    self.line += [line] * bool(line)
            else:
                text = WHITE_SPACE.sub(" ", child)
                text = (
                    text
                    if self.line and not self.line[-1].endswith(" ")
                    else text.lstrip(" ")
                )
                self.line += [text] * bool(text)

    def add_element(self, element: Element) -> None:
        if element.tag == "br":
            return self.end_line()
        if not element.is_block:
            return self.add_children(element)
        has_margin = element.tag in PARAGRAPH_TAGS and not (
            self.in_list and element.tag in LIST_TAGS
        )
        self.end_block(has_margin)
        if element.tag in LIST_TAGS:
            self.numbers.append(
                _get_int_attribute(element, "start", 1) if element.tag == "ol" else None
            )
            self.add_children(element)
            self.numbers.pop()
        elif element.tag == "li":
            self.add_indented(_render_lines(element, True), self.next_marker(element))
        elif element.tag in ("blockquote", "dd"):
            self.add_indented(_render_lines(element), "  ")
        elif element.tag == "table":
            self.add_table(element)
        else:
            self.add_children(element)
        self.end_block(has_margin)

    def next_marker(self, item: Element) -> str:
        if not self.numbers or self.numbers[-1] is None:
            return "- "
        self.numbers[-1] = _get_int_attribute(item, "value", self.numbers[-1]) + 1
        return f"{self.numbers[-1] - 1}. "

    def add_indented(self, lines: list[str], marker: str) -> None:
        for index, line in enumerate(lines):
            self.line.append((" " * len(marker) if index else marker) + line)
            self.end_line()

    def add_table(self, table: Element) -> None:
        """Render captions and other non-cell content first, as a browser does, followed by the rows."""
        rows, non_cell_content = [], Element("")
        _collect_table_rows(table, rows, non_cell_content)
        self.add_children(non_cell_content)
        self.end_block(False)
        self.add_indented(_render_table(rows), "")

    def end_line(self) -> None:
        text, self.line = "".join(self.line).rstrip(" "), []
        if text and self.margin and self.lines and self.lines[-1]:
            self.lines.append("")
        if text or self.lines and not self.margin:
            self.lines.append(text)
            self.margin = False

    def end_block(self, has_margin: bool) -> None:
        if self.line:
            self.end_line()
        self.margin |= has_margin


def _collect_table_rows(
    element: Element, rows: list[list[Element]], non_cell_content: Element
) -> None:
    for child in element.children:
        tag = "" if isinstance(child, str) else child.tag
        if tag in CELL_TAGS and rows:
            rows[-1].append(child)
        elif tag in ROW_GROUP_TAGS or tag in ("tr", "form"):
            rows += [[]] * (tag == "tr")
            _collect_table_rows(child, rows, non_cell_content)
        else:
            non_cell_content.children.append(child)


def _render_table(rows: list[list[Element]]) -> list[str]:
    """Render each row as one line of column-aligned cells, with support for `colspan` and `rowspan`."""
    grid = []
    next_free_row = [0] * MAX_COLUMNS
    widths = [0] * MAX_COLUMNS
    for row_index, row in enumerate(rows):
        cell_lines, spans, column = [_render_lines(cell) for cell in row], [], 0
        for cell, lines in zip(row, cell_lines):
            while column < MAX_COLUMNS and next_free_row[column] > row_index:
                column += 1
            end = max(
                min(column + _get_int_attribute(cell, "colspan", 1), MAX_COLUMNS),
                column + 1,
            )
            for spanned_column in range(column, min(end, MAX_COLUMNS)):
                next_free_row[spanned_column] = row_index + _get_int_attribute(
                    cell, "rowspan", 1
                )
            spans.append((column, end, " ".join(filter(None, lines))))
            column = end
        within_limits = column <= MAX_COLUMNS and all(
            _display_width(text) <= MAX_CELL_WIDTH for _, _, text in spans
        )
        grid.append(
            (spans, [])
            if within_limits
            else ([], [line for lines in cell_lines for line in lines])
        )
    for start, end, text in sorted(
        (span for spans, _ in grid for span in spans),
        key=lambda span: span[1] - span[0],
    ):
        widths[end - 1] += max(
            0, _display_width(text) + len(COLUMN_SEPARATOR) - sum(widths[start:end])
        )
    offsets, lines = list(accumulate(widths, initial=0)), []
    for spans, block_lines in grid:
        line = ""
        for start, _, text in spans:
            line += (
                " " * (offsets[start] - len(COLUMN_SEPARATOR) - _display_width(line))
                + COLUMN_SEPARATOR
                if start
                else ""
            ) + text
        lines += [line] if any(text for _, _, text in spans) else block_lines
    return lines


def _display_width(text: str) -> int:
    """Return the width in terminal columns, counting combining marks as 0 and wide characters as 2."""
    return (
        len(text)
        if text.isascii()
        else sum(1 + (east_asian_width(c) in "WF") for c in text if not combining(c))
    )


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
