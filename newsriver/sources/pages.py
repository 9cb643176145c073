"""Article pages -> body text, by the crawler's paragraph rule.

Body paragraphs are <p> elements whose class attribute is exactly
"content_text text-l". A <p> ends at its </p>, at the next <p>, or when its
parent element ends. Text inside script and style never counts. The parser is
the standard library's HTML tokenizer run inside an Arrow-batched pandas UDF.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

BODY_CLASS = "content_text text-l"
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
         "track", "wbr"}
#: Elements that end with the paragraph they stand in, even without an end tag. Others stay open.
_INLINE = {"a", "b", "big", "code", "em", "font", "i", "mark", "nobr", "s", "small", "span", "strike", "strong", "sub", "sup", "tt", "u"}


class _BodyParser(HTMLParser):
    def __init__(self, body_class: str):
        super().__init__(convert_charrefs=True)
        self.body_class = body_class
        self.stack: list[str] = []
        self.p_depth: int | None = None  # stack depth where the open <p> sits
        self.p_match = False
        self.buf: list[str] = []
        self.paragraphs: list[str] = []
        self.raw = 0  # inside script/style

    def _close_p(self):
        if self.p_depth is not None:
            if self.p_match:
                self.paragraphs.append("".join(self.buf).strip())
            self.stack[self.p_depth:] = [tag for tag in self.stack[self.p_depth + 1:] if tag not in _INLINE]
            self.p_depth, self.p_match, self.buf = None, False, []

    def handle_starttag(self, tag, attrs):
        if tag == "p":
            self._close_p()
            cls = None
            for k, v in attrs:
                if k == "class":
                    cls = v
                    break
            self.stack.append("p")
            self.p_depth = len(self.stack) - 1
            self.p_match = cls == self.body_class
            return
        if tag in ("script", "style"):
            self.raw += 1
        if tag not in _VOID:
            self.stack.append(tag)

    def handle_startendtag(self, tag, attrs):
        if tag == "p":
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in ("script", "style") and self.raw:
            self.raw -= 1
        if tag == "p":
            self._close_p()
            return
        if tag not in self.stack:
            return
        idx = len(self.stack) - 1 - self.stack[::-1].index(tag)
        if self.p_depth is not None and idx < self.p_depth:
            self._close_p()
        del self.stack[idx:]

    def handle_data(self, data):
        if self.p_depth is not None and self.p_match and not self.raw:
            self.buf.append(data)

    def result(self):
        self.close()
        self._close_p()
        return self.paragraphs


def extract_paragraphs(html: str | None, body_class: str = BODY_CLASS):
    if html is None:
        return None
    p = _BodyParser(body_class)
    p.feed(html)
    return p.result()


@F.pandas_udf(T.StructType([T.StructField("body", T.StringType()), T.StructField("paragraphs", T.IntegerType())]))
def _body_udf(pages: pd.Series) -> pd.DataFrame:
    bodies, counts = [], []
    for html in pages:
        paras = extract_paragraphs(html)
        bodies.append(None if paras is None else "\n\n".join(paras))
        counts.append(0 if paras is None else len(paras))
    return pd.DataFrame({"body": bodies, "paragraphs": counts})


def extract_body(html: Column) -> Column:
    """Struct(body, paragraphs): matched paragraphs joined by a blank line; no match
    gives ""; null html gives null and 0."""
    return _body_udf.asNondeterministic()(html)  # one pass, however its fields are used
