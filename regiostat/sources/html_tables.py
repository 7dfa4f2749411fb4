"""Table rows of stored HTML pages.

Spark has no HTML reader, so each page is parsed on the executors with the
standard library's ``html.parser`` inside an Arrow-batched ``mapInArrow``.
The per-page helper only builds a small element tree and reads one table;
filtering, deduplication and ordering stay in Spark.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements that never have content or an end tag.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
         "param", "source", "track", "wbr"}
# 1-based position of the data table among the page's tables.
DATA_TABLE_INDEX = 2
# row_pos of the entry that only says that a page has a table.
TABLE_POS = -2
# Pages parsed before their rows are handed on, so that memory doesn't grow with the batches read.
PAGES_AT_ONCE = 16


class _Node:
    __slots__ = ("tag", "children")

    def __init__(self, tag: str):
        self.tag = tag
        self.children: list = []


class _TreeBuilder(HTMLParser):
    """A forgiving element tree: unmatched end tags are ignored."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root")
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = _Node(tag)
        self.stack[-1].children.append(node)
        if tag not in _VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(_Node(tag))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_comment(self, data):
        # A comment ends the text node before it.
        self.stack[-1].children.append(_Node("#comment"))

    def handle_data(self, data):
        # The parser can deliver one text node in pieces, for example at a bare "<".
        children = self.stack[-1].children
        if children and isinstance(children[-1], str):
            children[-1] += data
        else:
            children.append(data)


def _walk(node: _Node):
    """Everything below a node in document order, however deep it is nested."""
    waiting = node.children[::-1]
    while waiting:
        child = waiting.pop()
        yield child
        if isinstance(child, _Node):
            waiting.extend(reversed(child.children))


def _descendants(node: _Node, tags: set[str]):
    return (child for child in _walk(node) if isinstance(child, _Node) and child.tag in tags)


def _first(node: _Node, tag: str):
    return next(_descendants(node, {tag}), None)


def _texts(node: _Node):
    return (child for child in _walk(node) if isinstance(child, str))


def cell_text(node: _Node) -> str:
    """Every text node stripped of white space, joined with nothing."""
    return "".join(s.strip() for s in _texts(node))


def page_table(html: str, table_index: int = DATA_TABLE_INDEX):
    """(header or None if no thead, [cells of each tr]) of the chosen table, or None.

    table_index is 1-based and clamped to the tables present. Rows are the tr
    under the table's first tbody (or the table itself); searches are
    recursive, so nested tables count.
    """
    builder = _TreeBuilder()
    try:
        builder.feed(html)
        builder.close()
    except Exception:
        return None
    tables = list(_descendants(builder.root, {"table"}))
    if not tables:
        return None
    table = tables[min(max(table_index, 1), len(tables)) - 1]
    thead = _first(table, "thead")
    header = None
    if thead is not None:
        header = [cell_text(c) for c in _descendants(thead, {"th", "td"})]
    body = _first(table, "tbody") or table
    rows = [[cell_text(c) for c in _descendants(tr, {"td", "th"})]
            for tr in _descendants(body, {"tr"})]
    return header, rows


PAGE_ROW_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("has_thead", T.BooleanType()),
    T.StructField("row_pos", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])
_ARROW_SCHEMA = pa.schema([
    ("snapshot_id", pa.int64()), ("source_id", pa.int64()), ("fetched_at", pa.timestamp("us", "UTC")),
    ("has_thead", pa.bool_()), ("row_pos", pa.int32()), ("cells", pa.list_(pa.string())),
])


def _parse_batches(batches):
    for batch in (b.slice(i, PAGES_AT_ONCE) for b in batches for i in range(0, b.num_rows, PAGES_AT_ONCE)):
        cols = {name: batch.column(name).to_pylist() for name in batch.schema.names}
        out = {f.name: [] for f in _ARROW_SCHEMA}
        for sid, src, at, html in zip(cols["snapshot_id"], cols["source_id"], cols["fetched_at"],
                                      cols["html"]):
            if html is None:
                continue
            parsed = page_table(html)
            if parsed is None:
                continue
            header, rows = parsed
            entries = [(TABLE_POS, [])]
            entries += [(-1, header)] if header is not None else []
            entries += list(enumerate(rows))
            for pos, cells in entries:
                out["snapshot_id"].append(sid)
                out["source_id"].append(src)
                out["fetched_at"].append(at)
                out["has_thead"].append(header is not None)
                out["row_pos"].append(pos)
                out["cells"].append(cells)
        yield pa.RecordBatch.from_pydict(out, schema=_ARROW_SCHEMA)


def page_contents(pages: DataFrame) -> DataFrame:
    """The rows of :func:`page_rows`, and for each page with a table an entry without cells at ``TABLE_POS``."""
    cols = pages.where(F.col("html").isNotNull()).select(
        "snapshot_id", "source_id", "fetched_at", "html")
    return cols.mapInArrow(_parse_batches, PAGE_ROW_SCHEMA)


def page_rows(pages: DataFrame) -> DataFrame:
    """Rows of each page's data table: (snapshot_id, source_id, fetched_at, has_thead, row_pos, cells).

    row_pos is the 0-based position among the table's tr; the thead header,
    when present, is the row with row_pos -1. Failed fetches (null html) and
    pages without a table give no rows.
    """
    return page_contents(pages).where(F.col("row_pos") != TABLE_POS)
