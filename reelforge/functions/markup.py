"""HTML element lookup, which requires tree traversal and so can't be done in SQL expressions.

Only raw text is returned. Cleaning, naming and casting are done by Spark in ``operators.pages``.
"""

import re
from html import unescape

# Matches the rest of a tag after its name; quoted values may contain ">".
ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""

_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | (script|style)(?=[\s/>]).*?(?:</\1\s*>|\Z)
            | (/?)([a-z][^\s/>]*+)({ATTRIBUTES})>
            | [!?/a-z][^>]*+(?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)

# From the HTML standard: void elements, and the open elements that each start tag implicitly closes.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BLOCK_TAGS = "article aside div dl footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
_CELL_TAGS = {"td", "th"}
_TABLE_SECTION_TAGS = {"thead", "tbody", "tfoot"}
_IMPLIED_END_TAGS = {
    **dict.fromkeys(_BLOCK_TAGS, {"p"}),
    **dict.fromkeys(_CELL_TAGS, {"caption", *_CELL_TAGS}),
    **dict.fromkeys(
        _TABLE_SECTION_TAGS, {"caption", "tr", *_CELL_TAGS, *_TABLE_SECTION_TAGS}
    ),
    **dict.fromkeys(("dd", "dt"), {"dd", "dt", "p"}),
    "tr": {"caption", "tr", *_CELL_TAGS},
    "li": {"li", "p"},
}
_LIST_PARENT_TAGS = {"li": {"ol", "ul"}, "dd": {"dl"}, "dt": {"dl"}}

# HTML clamps colspan to this value. Needed for a table's first row, whose width is otherwise unbounded.
_MAX_HEADER_COLSPAN = 1000


class _Element:
    """An HTML element with the index ranges of its descendant elements and text nodes."""

    end = text_end = None

    def __init__(
        self,
        tag: str,
        attributes: str,
        parent: "_Element | None",
        start: int,
        text_start: int,
    ):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.start, self.text_start = start, text_start


class _ParsedPage:
    """A page's elements and text nodes in document order, excluding comments, scripts and styles."""

    def __init__(self, html: str):
        self.elements: list[_Element] = []
        self.texts: list[str] = []
        self.text_parents: list[_Element] = []
        self._open = _Element("", "", None, 0, 0)
        tokens = iter([*_MARKUP.split(html), None, None, None, None])
        for text, _, is_end_tag, tag, attributes in zip(*[tokens] * 5):
            if text:
                self.texts.append(unescape(text))
                self.text_parents.append(self._open)
            if is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)

    def _start(self, tag: str, attributes: str) -> None:
        element = self._open if tag in _IMPLIED_END_TAGS else None
        while (
            element
            and element.tag != "table"
            and element.tag not in _LIST_PARENT_TAGS.get(tag, ())
        ):
            if element.tag in _IMPLIED_END_TAGS[tag]:
                self._close(element)
            element = element.parent
        if tag in _CELL_TAGS and (
            self._open.tag == "table" or self._open.tag in _TABLE_SECTION_TAGS
        ):
            self._start("tr", "")
        self._open = _Element(
            tag, attributes, self._open, len(self.elements) + 1, len(self.texts)
        )
        self.elements.append(self._open)
        if tag in _VOID_TAGS:
            self._close(self._open)

    def _end(self, tag: str) -> None:
        element = self._open
        while element.tag != tag and element.tag != "table" and element.parent:
            element = element.parent
        if element.tag == tag:
            self._close(element)

    def _close(self, element: _Element) -> None:
        while self._open is not element.parent:
            self._open.end, self._open.text_end = len(self.elements), len(self.texts)
            self._open = self._open.parent

    def text(self, element: _Element) -> str:
        return "".join(self.texts[element.text_start : element.text_end])

    def inside(self, ancestor: _Element, *tags: str) -> list[_Element]:
        return [
            element
            for element in self.elements[ancestor.start : ancestor.end]
            if element.tag in tags
        ]

    def span_pairs(self, section: _Element, value_at: int) -> list[tuple[str, str]]:
        """Return the text of the first span and the span at index ``value_at`` for each div that has both."""
        spans_per_div = (
            self.inside(div, "span") for div in self.inside(section, "div")
        )
        return [
            (self.text(spans[0]), self.text(spans[value_at]))
            for spans in spans_per_div
            if spans[value_at:]
        ]

    def grid(self, table: _Element) -> list[list[str | None]]:
        """Return table rows at the width of the first row, repeating cells across their rowspan and colspan."""
        rows: list[list[_Element]] = []
        for element in self.inside(table, "tr", *_CELL_TAGS):
            if _enclosing_table(element) is table:
                if element.tag == "tr":
                    rows.append([])
                elif rows:
                    rows[-1].append(element)
        grid: list[dict[int, str]] = [{} for _ in rows]
        for row_no, cells in enumerate(rows):
            column = 0
            for cell in cells:
                while column in grid[row_no]:
                    column += 1
                max_span = len(grid[0]) - column if row_no else _MAX_HEADER_COLSPAN
                spanned_cells = dict.fromkeys(
                    range(column, column + _parse_cell_span(cell, "colspan", max_span)),
                    self.text(cell),
                )
                for row in grid[
                    row_no : row_no + _parse_cell_span(cell, "rowspan", len(rows))
                ]:
                    row.update(spanned_cells)
        return [[row.get(column) for column in range(len(grid[0]))] for row in grid]


def _enclosing_table(element: _Element) -> _Element:
    while element.tag != "table":
        element = element.parent
    return element


def _parse_cell_span(cell: _Element, attr_name: str, max_span: int) -> int:
    match = cell.attributes and re.search(
        rf"""(?i)\s{attr_name}\s*=["'\s]*0*([1-9][0-9]*)""", cell.attributes
    )
    return int(min(float(match[1]) if match else 1, max_span))


def outline(
    html: str, with_tables: bool, heading: str | None, anchor: str | None
) -> tuple:
    """Extract a page's tables, the span pairs in the ``heading`` section and those around the ``anchor`` text.

    Each part is ``None`` if it wasn't requested or its heading or anchor text wasn't found.
    """
    page = _ParsedPage(html)
    tables = heading_pairs = anchor_pairs = None
    if with_tables:
        tables = [
            page.grid(element) for element in page.elements if element.tag == "table"
        ]
    if heading is not None:
        heading_node = next(
            (
                node
                for node in page.elements
                if node.tag == "h2" and heading in page.text(node)
            ),
            None,
        )
        heading_pairs = heading_node and page.span_pairs(
            heading_node.parent, value_at=-1
        )
    if anchor in page.texts:
        second_ancestor = page.text_parents[page.texts.index(anchor)].parent
        third_ancestor = second_ancestor and second_ancestor.parent
        anchor_pairs = third_ancestor and page.span_pairs(third_ancestor, value_at=1)
    return tables, heading_pairs, anchor_pairs
