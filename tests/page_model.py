"""Slow, simple reference implementations of the HTML page Spark jobs, using the standard library parser."""

import re
from html.parser import HTMLParser

from tests.support import make_arrow_table, read_table_rows

IMPLIED_END_TAGS = {
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    "li": {"li"},
}


class Node:
    def __init__(self, tag, attributes, parent):
        self.tag = tag
        self.attributes = dict(attributes)
        self.parent = parent
        self.children = []

    def walk(self):
        """Yield ``(node, parent)`` for every descendant, including text nodes."""
        for child in self.children:
            yield child, self
            if isinstance(child, Node):
                yield from child.walk()

    def find(self, *tags):
        return [
            node
            for node, _ in self.walk()
            if isinstance(node, Node) and node.tag in tags
        ]

    def nearest(self, tag):
        return self.parent if self.parent.tag == tag else self.parent.nearest(tag)

    @property
    def text(self):
        return "".join(node for node, _ in self.walk() if isinstance(node, str))


class HtmlTreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = self.current = Node("", [], None)
        # Strip a truncated tag at the end of the page: the HTML standard drops it, but HTMLParser keeps it as text.
        self.feed(re.sub(r"<[!/A-Za-z][^>]*\Z", "", html or ""))
        self.close()

    def handle_starttag(self, tag, attributes):
        while self.current.tag in IMPLIED_END_TAGS.get(tag, ()):
            self.current = self.current.parent
        node = Node(tag, attributes, self.current)
        self.current.children.append(node)
        if tag not in ("br", "meta", "img"):
            self.current = node

    def handle_endtag(self, tag):
        node = self.current
        while node and node.tag != tag:
            node = node.parent
        if node:
            self.current = node.parent

    def handle_data(self, data):
        self.current.children.append(data)


def grid(table):
    cells = {}
    rows = [row for row in table.find("tr") if row.nearest("table") is table]
    for y, row in enumerate(rows):
        for cell in (
            cell for cell in row.find("td", "th") if cell.nearest("tr") is row
        ):
            x = next(x for x in range(10_000) if (y, x) not in cells)
            for row_offset in range(int(cell.attributes.get("rowspan", 1))):
                for col_offset in range(int(cell.attributes.get("colspan", 1))):
                    cells[y + row_offset, x + col_offset] = (
                        " ".join(cell.text.split()) or None
                    )
    width = sum(y == 0 for y, _ in cells)
    return [
        (y, x + 1, cells[0, x], cells.get((y, x)))
        for y in range(1, len(rows))
        for x in range(width)
    ]


def totals(heading):
    for spans in filter(None, (div.find("span") for div in heading.parent.find("div"))):
        label = spans[0].text.strip()
        first_word = re.match("[A-Za-z]+", label)
        yield "All" + (
            first_word[0] if first_word and "\n" not in label else label
        ), spans[-1].text.strip()


def extract_facts(anchor):
    for spans in (div.find("span") for div in anchor.parent.parent.find("div")):
        if len(spans) > 1:
            name, value = (span.text.replace("\n", "").strip() for span in spans[:2])
            value = " ".join(filter(None, value.split(" ")))
            if name != "IMDbPro":
                caption = (
                    "See full company information"
                    if name == "Domestic Distributor"
                    else ""
                )
                yield name, value.replace(caption, "")


def build_page_tables(data_dir):
    """Build the expected page job outputs for a data directory, plus heading and anchor flags for each page."""
    links = []
    cells = []
    total_pairs = []
    fact_pairs = []
    landmarks = []
    for response in read_table_rows(data_dir, "responses"):
        seq, source = response["seq"], response["source_name"]
        if response["http_status"] != 200 or source not in ("index", "boxoffice"):
            continue
        page = HtmlTreeBuilder(response["body"]).root
        hrefs = [
            anchor.attributes["href"] or ""
            for anchor in page.find("a")
            if "href" in anchor.attributes
        ]
        links += [(seq, link_no, source, href) for link_no, href in enumerate(hrefs, 1)]
        if source == "boxoffice":
            cells += [
                (seq, table_no, *cell)
                for table_no, table in enumerate(page.find("table"), 1)
                for cell in grid(table)
            ]
            headings = [
                heading for heading in page.find("h2") if "All Releases" in heading.text
            ]
            anchors = [
                parent
                for node, parent in page.walk()
                if node == "Earliest Release Date"
            ]
            total_pairs += [
                (seq, i, *pair)
                for heading in headings[:1]
                for i, pair in enumerate(totals(heading), 1)
            ]
            fact_pairs += [
                (seq, i, *pair)
                for anchor in anchors[:1]
                for i, pair in enumerate(extract_facts(anchor), 1)
            ]
            landmarks.append((seq, bool(headings), bool(anchors)))
    pair_schema = "seq bigint, pair_no int, fact_name string, fact_value string"
    return {
        "extract_page_links": make_arrow_table(
            links, "seq bigint, link_no int, source_name string, href string"
        ),
        "extract_page_tables": make_arrow_table(
            cells,
            "seq bigint, table_no int, row_no int, col_no int, header string, cell_text string",
        ),
        "extract_release_totals": make_arrow_table(total_pairs, pair_schema),
        "extract_page_facts": make_arrow_table(fact_pairs, pair_schema),
        "page_landmarks": make_arrow_table(
            landmarks, "seq bigint, has_heading boolean, has_anchor boolean"
        ),
    }
