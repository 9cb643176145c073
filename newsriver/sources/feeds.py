"""RSS 2.0 feed documents -> entry rows.

Feed XML is parsed incrementally so a document cut off mid-way still yields the
items that closed before the cut; the parse runs in an Arrow-batched pandas UDF
(one small per-document helper) and Spark explodes the resulting arrays.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from xml.sax.saxutils import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DC = "{http://purl.org/dc/elements/1.1/}"

ENTRY_TYPE = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("published", T.StringType()),
])
FEED_TYPE = T.StructType([
    T.StructField("parsed", T.BooleanType()),
    T.StructField("entries", T.ArrayType(ENTRY_TYPE)),
])


def _text(el):
    return None if el is None else "".join(el.itertext()).strip()


def _markup(el):
    """The element's content with the tags inside it, which feeds should escape but don't always."""
    if el is None:
        return None
    return ((el.text or "") + unescape("".join(ET.tostring(child, encoding="unicode") for child in el))).strip()


def _child(item, *names):
    for n in names:
        el = item.find(n)
        if el is not None:
            return el
    return None


def _entry(item, position):
    link = item.find("link")
    if link is None:
        return None
    author_el = _child(item, f"{DC}creator", "author")
    date_el = _child(item, f"{DC}date", "pubDate")
    return (position, _text(item.find("title")), _text(link), _markup(item.find("description")),
            _text(author_el), _text(date_el))


def parse_feed(xml: str | None):
    """(parsed, entries): ``parsed`` is true when the whole document is well-formed;
    entries are the closed <item> elements with a <link>, with their 1-based
    position among all items of the document."""
    if xml is None:
        return False, []
    parser = ET.XMLPullParser(events=("start", "end"))
    entries, position, ok = [], 0, True
    try:
        parser.feed(xml)
        parser.close()
    except ET.ParseError:
        ok = False
    try:
        for event, el in parser.read_events():
            if el.tag != "item":
                continue
            if event == "start":
                position += 1
                el.set("_pos", str(position))
            else:
                e = _entry(el, int(el.get("_pos")))
                if e is not None:
                    entries.append(e)
    except ET.ParseError:
        ok = False
    return ok, entries


@F.pandas_udf(FEED_TYPE)
def _feed_udf(docs: pd.Series) -> pd.DataFrame:
    out = [parse_feed(d) for d in docs]
    return pd.DataFrame({"parsed": [o[0] for o in out],
                         "entries": [[dict(zip(ENTRY_TYPE.names, e)) for e in o[1]] for o in out]})


def decode_feed(xml: Column) -> Column:
    """Struct(parsed, entries ARRAY<STRUCT<position, title, link, summary, author, published>>)."""
    return _feed_udf.asNondeterministic()(xml)  # one pass, however its fields are used
