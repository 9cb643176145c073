"""Strict JSON decoding of message values and landing files.

Spark's JSON readers are lenient in ways that change results here (single quotes,
numbers coerced to strings, trailing text after the value, duplicate keys), so
the strict check runs in an Arrow-batched pandas UDF over Python's ``json``
module: whole text, double quotes only, last duplicate key wins, no NaN or
Infinity. Everything after decoding stays in Spark expressions.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _no_constants(name):
    raise ValueError(f"not JSON: {name}")


def strict_loads(text):
    """The decoded text. Whole numbers become floats, as Python reads no int of over 4,300 digits."""
    return json.loads(text, parse_constant=_no_constants, parse_int=float)


def _utf8(s):
    """Lone surrogates (valid JSON escapes) cannot be stored as UTF-8; replace them."""
    if s is None:
        return None
    try:
        s.encode("utf-8")
        return s
    except UnicodeEncodeError:
        return s.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


MESSAGE_FIELDS = ("title", "link", "summary", "published", "author", "content")
_REQUIRED = ("title", "link", "summary", "published")
_OPTIONAL = ("author", "content")

MESSAGE_TYPE = T.StructType(
    [T.StructField("reason", T.StringType())]
    + [T.StructField(f, T.StringType()) for f in MESSAGE_FIELDS])


def _decode_message(value):
    if value is None:
        return ("null_value",) + (None,) * 6
    try:
        obj = strict_loads(value)
    except (ValueError, RecursionError):
        return ("not_json",) + (None,) * 6
    if not isinstance(obj, dict):
        return ("not_object",) + (None,) * 6
    if any(k not in obj for k in _REQUIRED):
        return ("missing_field",) + (None,) * 6
    if any(not isinstance(obj[k], str) for k in _REQUIRED) or any(
            obj.get(k) is not None and not isinstance(obj.get(k), str) for k in _OPTIONAL):
        return ("wrong_type",) + (None,) * 6
    return (None,) + tuple(_utf8(obj.get(k)) for k in MESSAGE_FIELDS)


@F.pandas_udf(MESSAGE_TYPE)
def _message_udf(values: pd.Series) -> pd.DataFrame:
    rows = [_decode_message(v) for v in values]
    return pd.DataFrame(rows, columns=["reason", *MESSAGE_FIELDS])


def decode_message(value: Column) -> Column:
    """Struct(reason, title, link, summary, published, author, content).

    ``reason`` is null for a valid message, else the first failure of:
    null_value, not_json, not_object, missing_field, wrong_type.
    """
    return _message_udf.asNondeterministic()(value)  # one pass, however its fields are used


LANDING_FIELDS = ("title", "writer", "write_date", "category", "content", "link", "keywords")
LANDING_TYPE = T.StructType(
    [T.StructField("parse_ok", T.BooleanType())]
    + [T.StructField(f, T.StringType()) for f in LANDING_FIELDS]
    + [T.StructField("embedding_width", T.IntegerType()),
       T.StructField("embedding_numeric", T.BooleanType()),
       T.StructField("keyword_list", T.ArrayType(T.StringType()))])


def _is_number(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def _decode_landing(body, embedding=True):
    empty = (False,) + (None,) * 10
    if body is None:
        return empty
    try:
        obj = strict_loads(body)
    except (ValueError, RecursionError):
        return empty
    if not isinstance(obj, dict):
        return empty
    fields = tuple(_utf8(obj.get(k)) if isinstance(obj.get(k), str) else None for k in LANDING_FIELDS)
    width, numeric = None, None
    emb = obj.get("embedding")
    if embedding and isinstance(emb, str):
        try:
            arr = strict_loads(emb)
        except (ValueError, RecursionError):
            arr = None
        if isinstance(arr, list):
            width = len(arr)
            numeric = all(_is_number(x) for x in arr)
    kws = None
    kw_text = obj.get("keywords")
    if isinstance(kw_text, str):
        try:
            arr = strict_loads(kw_text)
        except (ValueError, RecursionError):
            arr = None
        if isinstance(arr, list):
            kws = [_utf8(x) for x in arr if isinstance(x, str)]
    return (True,) + fields + (width, numeric, kws)


def decode_landing(body: Column, embedding: bool = True) -> Column:
    """Struct of a landing file's record: parse_ok, the seven text fields (null when
    absent or not a string), embedding_width (elements when the embedding text is a
    JSON array), embedding_numeric (all elements numbers) and keyword_list (the
    string elements of the keywords JSON array text, null if it is none). Without ``embedding`` its long
    text is not looked into and both of its fields are null.

    Give the struct a name before using its fields: each mention of this column is a
    decoding of its own."""

    def decode(bodies: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_decode_landing(b, embedding) for b in bodies], columns=LANDING_TYPE.names)

    return F.pandas_udf(decode, LANDING_TYPE).asNondeterministic()(body)
