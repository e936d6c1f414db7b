"""HTML pages as element arrays: the one Python step, and helpers over its output.

``with_page_tree`` runs the standard library's ``html.parser`` inside
``mapInArrow`` and adds, per page, two arrays:

* ``texts``: the stripped, non-empty text nodes in document order, outside
  script, style and comments (nested text is stored once);
* ``elements``: one struct per start tag in document order with its parent,
  the index of its last descendant (``last_idx``), its tag, attributes, id,
  class tokens, the range ``[t0, t1)`` of ``texts`` it contains, and the raw
  content of script and style elements. ``json`` is set where a script's content is
  JSON that repeats a key: the same with each key's last value only, which Spark can read.

Element ``d`` is a descendant of ``a`` exactly when ``a.idx < d.idx <= a.last_idx``,
so selectors become plain predicates and every extraction job after this step is
a native expression over the arrays of one page: no shuffle and no more Python.

Tree rules: tag and attribute names lower case; void elements have no children;
an end tag closes back to the nearest open element of its name and is ignored
when none is open; elements still open end with the document; a repeated
attribute keeps its first value; attribute values are entity-decoded.
"""

from __future__ import annotations

import json
import sys
from html.parser import HTMLParser

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements that never have children.
VOID_TAGS = frozenset(
    ["br", "img", "input", "meta", "link", "hr", "wbr", "source", "area", "base", "col", "embed", "param", "track"]
)
# Elements whose content is raw text, kept out of the page text.
RAW_TEXT_TAGS = frozenset(["script", "style"])
# HTML whose trees a task holds at once; as Python objects they take dozens of times its size.
SLICE_BYTES = 1 << 20

ELEMENT_TYPE = T.StructType(
    [
        T.StructField("idx", T.IntegerType()),
        T.StructField("parent_idx", T.IntegerType()),
        T.StructField("last_idx", T.IntegerType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("tag", T.StringType()),
        T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
        T.StructField("id", T.StringType()),
        T.StructField("classes", T.ArrayType(T.StringType())),
        T.StructField("t0", T.IntegerType()),
        T.StructField("t1", T.IntegerType()),
        T.StructField("content", T.StringType()),
        T.StructField("json", T.StringType()),
    ]
)
TREE_FIELDS = [
    T.StructField("texts", T.ArrayType(T.StringType())),
    T.StructField("elements", T.ArrayType(ELEMENT_TYPE)),
    T.StructField("parse_error", T.StringType()),
]


def last_values(text: str) -> str | None:
    """JSON text with the last value of each repeated key; None if no key repeats or it isn't JSON."""
    repeated = []

    def members(pairs: list[tuple]) -> dict:
        held = dict(pairs)
        if len(held) < len(pairs):
            repeated.append(True)
        return held

    try:
        value = json.loads(text, object_pairs_hook=members)
        return json.dumps(value) if repeated else None
    except (ValueError, RecursionError):
        return None


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements: list[dict] = []
        self.texts: list[str] = []
        self.stack: list[int] = []
        self.pending: list[str] = []

    def _flush(self) -> None:
        if not self.pending:
            return
        data = "".join(self.pending)
        self.pending = []
        if self.stack:
            top = self.elements[self.stack[-1]]
            if top["tag"] in RAW_TEXT_TAGS:
                top["content"] = (top["content"] or "") + data
                return
        stripped = data.strip()
        if stripped:
            self.texts.append(stripped)

    def _close(self, i: int) -> None:
        el = self.elements[i]
        el["last_idx"] = len(self.elements) - 1
        el["t1"] = len(self.texts)

    def handle_starttag(self, tag, attrs):
        self._flush()
        amap: dict[str, str] = {}
        for name, value in attrs:
            if name not in amap:
                amap[name] = "" if value is None else value
        idx = len(self.elements)
        cls = amap.get("class")
        el = {
            "idx": idx,
            "parent_idx": self.stack[-1] if self.stack else None,
            "last_idx": idx,
            "depth": len(self.stack),
            "tag": tag,
            "attrs": list(amap.items()),
            "id": amap.get("id"),
            "classes": cls.split() if cls else [],
            "t0": len(self.texts),
            "t1": len(self.texts),
            "content": "" if tag in RAW_TEXT_TAGS else None,
        }
        self.elements.append(el)
        if tag not in VOID_TAGS:
            self.stack.append(idx)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self._flush()
        for pos in range(len(self.stack) - 1, -1, -1):
            if self.elements[self.stack[pos]]["tag"] == tag:
                while len(self.stack) > pos:
                    self._close(self.stack.pop())
                return

    def handle_data(self, data):
        self.pending.append(data)

    def handle_comment(self, data):
        self._flush()

    def handle_decl(self, decl):
        self._flush()

    def handle_pi(self, data):
        self._flush()

    def unknown_decl(self, data):
        self._flush()

    def finish(self) -> tuple[list[str], list[dict]]:
        self.close()
        self._flush()
        while self.stack:
            self._close(self.stack.pop())
        for el in self.elements:
            if el["tag"] == "script" and (content := el["content"].strip())[:1] in ("{", "["):
                el["json"] = last_values(content)
        return self.texts, self.elements


def build_tree(html: str) -> tuple[list[str], list[dict]]:
    """Text nodes and elements of one page (see the module docstring)."""
    builder = _TreeBuilder()
    builder.feed(html)
    return builder.finish()


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    if isinstance(dt, T.MapType):
        return pa.map_(_arrow_type(dt.keyType), _arrow_type(dt.valueType))
    if isinstance(dt, T.StructType):
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType)) for f in dt.fields])
    raise TypeError(dt)


_TEXTS_ARROW = _arrow_type(TREE_FIELDS[0].dataType)
_ELEMENTS_ARROW = _arrow_type(TREE_FIELDS[1].dataType)


def _page_slices(batches, html_col: str):
    """The batches cut so that each holds about `SLICE_BYTES` of HTML at most; a single longer page stays whole."""
    for batch in batches:
        start = held = 0
        for i, size in enumerate(pc.binary_length(batch.column(html_col)).to_pylist()):
            if i > start and held + (size or 0) > SLICE_BYTES:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size or 0
        yield batch.slice(start)


def _tree_batches(batches, html_col: str, keep: list[str]):
    for batch in _page_slices(batches, html_col):
        texts_out, elems_out, errors = [], [], []
        for html in batch.column(html_col).to_pylist():
            if html is None:
                texts_out.append(None)
                elems_out.append(None)
                errors.append(None)
                continue
            try:
                texts, elements = build_tree(html)
                texts_out.append(texts)
                elems_out.append(elements)
                errors.append(None)
            except Exception as exc:
                texts_out.append([])
                elems_out.append([])
                errors.append(f"{type(exc).__name__}: {exc}")
        arrays = [batch.column(name) for name in keep]
        arrays += [
            pa.array(texts_out, type=_TEXTS_ARROW),
            pa.array(elems_out, type=_ELEMENTS_ARROW),
            pa.array(errors, type=pa.string()),
        ]
        yield pa.RecordBatch.from_arrays(arrays, names=keep + [f.name for f in TREE_FIELDS])


def with_page_tree(pages: DataFrame, html_col: str = "html", keep_html: bool = False) -> DataFrame:
    """Add ``texts``, ``elements`` and ``parse_error`` parsed from ``html_col``.

    Narrow: each page is parsed on its own, in place, so partitioning is kept.
    A page with null html gets null arrays; a page the parser cannot read gets
    empty arrays and an error message. Select only the columns you need before
    calling this: Catalyst cannot prune through the Python step.
    """
    keep = [f.name for f in pages.schema.fields if keep_html or f.name != html_col]
    out_schema = T.StructType([pages.schema[name] for name in keep] + TREE_FIELDS)

    def run(batches):
        return _tree_batches(batches, html_col, keep)

    return pages.mapInArrow(run, out_schema)


# The parser travels with the task by value, so Python workers need nothing
# from this package installed to run it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# ---------------------------------------------------------------------------
# Expressions over the element arrays of a page.


def element_text(e: Column, sep: str = " ") -> Column:
    """Element text: its stripped descendant text nodes joined by ``sep``."""
    return F.array_join(F.slice(F.col("texts"), e["t0"] + 1, e["t1"] - e["t0"]), sep)


def has_class(e: Column, name: str) -> Column:
    """Class selector test: ``name`` is one of the element's class tokens."""
    return F.array_contains(e["classes"], name)


def is_descendant(d: Column, a: Column) -> Column:
    """``d`` lies inside ``a``."""
    return (d["idx"] > a["idx"]) & (d["idx"] <= a["last_idx"])


def descendants(e: Column) -> Column:
    """The elements inside ``e``: a contiguous slice, as elements are stored in document order."""
    return F.slice(F.col("elements"), e["idx"] + 2, e["last_idx"] - e["idx"])


def element_by_idx(i: Column) -> Column:
    """The element with index ``i`` (null when ``i`` is null)."""
    return F.try_element_at(F.col("elements"), i + 1)


def first_element(pred) -> Column:
    """The first element (document order) satisfying ``pred``, or null."""
    return F.try_element_at(F.filter(F.col("elements"), pred), F.lit(1))


def page_text() -> Column:
    """All text nodes of the page, stripped and joined by one space."""
    return F.array_join(F.col("texts"), " ")
