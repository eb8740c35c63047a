"""Executor-side structure extraction from stored box-office pages.

Spark has no HTML reader, and regular expressions cannot follow nested
containers, so each page is parsed once with Python's standard
``html.parser`` into a light element tree.  The helper only *locates*
things - cells, boxes, tables, links - and returns their raw texts as
nested arrays; every conversion to typed values happens afterwards in
native Spark expressions.  It runs inside ``mapInArrow``, one Arrow batch
of pages at a time.
"""

from __future__ import annotations

import re
import sys
from html.parser import HTMLParser

from pyspark.sql import types as T

# Elements that never have content.
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
             "param", "source", "track", "wbr"}
# Elements whose text has no entities.
RAW_TEXT_TAGS = {"script", "style"}
# A new start tag of the key implicitly closes an open element of the values.
IMPLIED_END = {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"},
               "li": {"li"}, "p": {"p"}, "option": {"option"}}
# Cleaning profiles: tags unwrapped (content kept) and removed with content.
DETAIL_UNWRAP = {"a", "b", "i", "u", "nobr", "font"}
LISTING_UNWRAP = {"b", "i", "u", "nobr", "font"}
DETAIL_REMOVE = {"script", "img", "br"}
DETAIL_REMOVE_IDS = {("div", "hp_banner"), ("ul", "leftnav")}
# Characters dropped from lifetime-gross cells: $ , + = : ( ) and no-break space.
LIFETIME_STRIP = re.compile("[$,+=:()\u00a0]")


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent

    def classes(self):
        return (self.attrs.get("class") or "").split()

    def iter(self):
        """This element and all descendant elements, in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))

    def find_all(self, tag, cls=None):
        return [e for e in self.iter() if e is not self and e.tag == tag
                and (cls is None or cls in e.classes())]

    def find(self, tag, cls=None):
        for e in self.iter():
            if e is not self and e.tag == tag and (cls is None or cls in e.classes()):
                return e
        return None

    def strings(self):
        """Text nodes under this element, in document order."""
        out = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            else:
                stack.extend(reversed(node.children))
        return out

    def text(self):
        return "".join(self.strings())


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#root", {}, None)
        self.current = self.root

    def handle_starttag(self, tag, attrs):
        closes = IMPLIED_END.get(tag)
        if closes:
            node = self.current
            while node is not self.root and node.tag not in ("table", "ul", "ol", "select"):
                if node.tag in closes:
                    self.current = node.parent
                    break
                node = node.parent
        element = Element(tag, {k: (v or "") for k, v in attrs}, self.current)
        self.current.children.append(element)
        if tag not in VOID_TAGS:
            self.current = element

    def handle_startendtag(self, tag, attrs):
        element = Element(tag, {k: (v or "") for k, v in attrs}, self.current)
        self.current.children.append(element)

    def handle_endtag(self, tag):
        node = self.current
        while node is not self.root and node.tag != tag:
            node = node.parent
        if node is not self.root:
            self.current = node.parent

    def handle_data(self, data):
        self.current.children.append(data)


def parse(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def cleaned(root: Element, profile: str) -> Element:
    """The tree after a cleaning profile: formatting tags unwrapped and, for
    ``detail``, scripts, images, line breaks, the banner and the navigation
    list removed with their content.  Text nodes stay separate nodes."""
    unwrap = DETAIL_UNWRAP if profile == "detail" else LISTING_UNWRAP

    def removed(e: Element) -> bool:
        if profile != "detail":
            return False
        return e.tag in DETAIL_REMOVE or (e.tag, e.attrs.get("id")) in DETAIL_REMOVE_IDS

    def rebuild(e: Element, parent: Element | None) -> Element:
        copy = Element(e.tag, e.attrs, parent)
        copy.children = flatten(e.children, copy)
        return copy

    def flatten(children, parent):
        out = []
        for child in children:
            if isinstance(child, str):
                out.append(child)
            elif removed(child):
                continue
            elif child.tag in unwrap:
                out.extend(flatten(child.children, parent))
            else:
                out.append(rebuild(child, parent))
        return out

    return rebuild(root, None)


def serialize(e: Element) -> str:
    from html import escape

    parts = []

    def emit(node, inside=None):
        if isinstance(node, str):
            parts.append(node if inside in RAW_TEXT_TAGS else escape(node, quote=False))
            return
        if node.tag != "#root":
            attrs = "".join(f' {k}="{escape(v)}"' for k, v in node.attrs.items())
            parts.append(f"<{node.tag}{attrs}>")
        for child in node.children:
            emit(child, node.tag)
        if node.tag != "#root" and node.tag not in VOID_TAGS:
            parts.append(f"</{node.tag}>")

    emit(e)
    return "".join(parts)


def _cells(row: Element) -> list[Element]:
    return [c for c in row.find_all("td")]


def _box(root: Element, heading: str) -> Element | None:
    for box in root.find_all("div", "mp_box"):
        tab = box.find("div", "mp_box_tab")
        if tab is not None and tab.text().strip() == heading:
            return box
    return None


def summary_parts(root: Element) -> dict:
    """Facts cells, lifetime-gross rows and player rows of a summary page."""
    centers = root.find_all("center")
    table = centers[0].find("table") if centers else None
    facts = None
    if table is not None:
        facts = []
        for cell in table.find_all("td"):
            key, sep, value = cell.text().partition(":")
            if sep:
                facts.append({"k": key.strip(), "v": value.strip()})
    lifetime = []
    box = _box(root, "Total Lifetime Grosses")
    if box is not None:
        for row in box.find_all("tr"):
            cells = _cells(row)
            if len(cells) > 1:
                lifetime.append({"k": LIFETIME_STRIP.sub("", cells[0].text()).strip(),
                                 "v": LIFETIME_STRIP.sub("", cells[1].text()).strip()})
    players = []
    box = _box(root, "The Players")
    if box is not None:
        for row in box.find_all("tr"):
            cells = _cells(row)
            if len(cells) > 1:
                players.append({"role": cells[0].text(), "names": cells[1].strings()})
    return {"has_center": bool(centers), "facts": facts, "lifetime": lifetime,
            "players": players}


def weekly_parts(root: Element) -> dict:
    """Year labels and chart rows of a weekly page.

    Each ``table.chart-wide`` is paired with the year label written before
    it (the label nodes of the second ``<center>`` alternate with tables).
    """
    centers = root.find_all("center")
    year_of_table = {}
    if len(centers) > 1:
        year = None
        for child in centers[1].children:
            if isinstance(child, Element) and child.tag == "table":
                year_of_table[id(child)] = year
                continue
            label = (child if isinstance(child, str) else child.text()).strip()
            if label:
                year = label
    rows = []
    charts = root.find_all("table", "chart-wide")
    for table_no, table in enumerate(charts):
        year = year_of_table.get(id(table))
        for row_no, row in enumerate(table.find_all("tr")):
            if row_no == 0:
                continue
            rows.append({"table_no": table_no, "year": year,
                         "cells": [c.text() for c in _cells(row)]})
    return {"has_chart": bool(charts), "weeks": rows}


def listing_parts(root: Element) -> dict:
    """Links whose href contains ``id=`` and every href, in document order."""
    links, hrefs = [], []
    for e in root.iter():
        href = e.attrs.get("href")
        if href is None:
            continue
        hrefs.append(href)
        if "id=" in href:
            links.append({"href": href, "text": e.text()})
    return {"links": links, "hrefs": hrefs}


KV = T.ArrayType(T.StructType([T.StructField("k", T.StringType()),
                               T.StructField("v", T.StringType())]))
PAGE_PARTS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("has_center", T.BooleanType()),
    T.StructField("facts", KV),
    T.StructField("lifetime", KV),
    T.StructField("players", T.ArrayType(T.StructType([
        T.StructField("role", T.StringType()),
        T.StructField("names", T.ArrayType(T.StringType()))]))),
    T.StructField("has_chart", T.BooleanType()),
    T.StructField("weeks", T.ArrayType(T.StructType([
        T.StructField("table_no", T.IntegerType()),
        T.StructField("year", T.StringType()),
        T.StructField("cells", T.ArrayType(T.StringType()))]))),
    T.StructField("links", T.ArrayType(T.StructType([
        T.StructField("href", T.StringType()),
        T.StructField("text", T.StringType())]))),
    T.StructField("hrefs", T.ArrayType(T.StringType())),
    T.StructField("clean_html", T.StringType()),
    T.StructField("error", T.StringType()),
])


def page_parts(page_id: int, html: str, kind: str, with_clean: bool = False) -> dict:
    """Structure of one page of ``kind`` summary, weekly or listing."""
    out = {"page_id": page_id}
    # The tree is walked by functions that call themselves: leave room for every tag to be nested in the last.
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 1000 + 10 * (html or "").count("<")))
    try:
        root = parse(html)
        title = root.find("title")
        out["title"] = title.text() if title is not None else None
        profile = "listing" if kind == "listing" else "detail"
        tree = cleaned(root, profile)
        if kind == "summary":
            out.update(summary_parts(tree))
        elif kind == "weekly":
            out.update(weekly_parts(tree))
        elif kind == "listing":
            out.update(listing_parts(tree))
        if with_clean:
            out["clean_html"] = serialize(tree)
    except Exception as exc:
        out["error"] = f"{type(exc).__name__}: {exc}"
    return out


def parts_schema(passed: T.StructType) -> T.StructType:
    """Output of :func:`parts_batches`: the passed-through columns, then the parts."""
    return T.StructType(list(passed.fields)
                        + [f for f in PAGE_PARTS.fields if f.name != "page_id"])


def parts_batches(batches, kind_col: str, with_clean: bool, passed: T.StructType):
    """``mapInArrow`` body: Arrow batches of pages in, page structures out.

    Columns named in ``passed`` are carried through unchanged, so callers
    never have to join the structures back to the page rows.
    """
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(parts_schema(passed))
    part_names = [f.name for f in PAGE_PARTS.fields if f.name != "page_id"]
    for batch in batches:
        ids = batch.column("page_id").to_pylist()
        htmls = batch.column("html").to_pylist()
        kinds = batch.column(kind_col).to_pylist()
        rows = [page_parts(i, h, k, with_clean) for i, h, k in zip(ids, htmls, kinds)]
        parts = pa.RecordBatch.from_pylist(rows, schema=to_arrow_schema(PAGE_PARTS))
        columns = [batch.column(f.name) for f in passed.fields]
        columns += [parts.column(name) for name in part_names]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)
