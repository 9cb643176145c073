"""String column expressions: Unicode strip, file-name slugs, tokens, categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsriver import vocab

# Java's (?U)\s is Unicode White_Space; Python's str.isspace also counts the four
# information separators U+001C..U+001F, so they are added to match str.strip().
_WS = r"[\s\x1c-\x1f]"
_STRIP = rf"(?U)^{_WS}+|{_WS}+\z"


def ustrip(c: Column) -> Column:
    """Remove Unicode white space at both ends, as Python's ``str.strip()`` does."""
    return F.regexp_replace(c, F.lit(_STRIP), F.lit(""))


def leads_with_space(c: Column) -> Column:
    """Whether a text begins with Unicode white space."""
    return c.rlike(rf"(?U)^{_WS}")


def slug(title: Column, max_chars: int, spaces_to_underscore: bool) -> Column:
    """File-name slug: cut to ``max_chars`` code points first, then keep Unicode
    letters and numbers, space, '-' and '_'; optionally turn spaces into '_'."""
    cut = F.substring(title, 1, max_chars)
    kept = F.regexp_replace(cut, F.lit(r"[^\p{L}\p{N} _-]"), F.lit(""))
    return F.translate(kept, " ", "_") if spaces_to_underscore else kept


def tokens(text: Column, min_len: int = 2) -> Column:
    """Maximal runs of Unicode letters and numbers, lower-cased, at least
    ``min_len`` code points long, in text order."""
    parts = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.filter(parts, lambda t: F.length(t) >= min_len)


def normalize_category(reply: Column) -> Column:
    """Map a free-text category (model reply or editor label) onto the fixed list.

    Strip; if the category marker occurs keep the text between its first and second
    occurrence; drop both quote characters; strip again; anything not exactly one of
    the categories becomes the unclassified value. Null stays null.
    """
    s = ustrip(reply)
    s = F.when(F.instr(s, vocab.CATEGORY_MARKER) > 0,
               F.split_part(s, F.lit(vocab.CATEGORY_MARKER), F.lit(2))).otherwise(s)
    s = ustrip(F.translate(s, "\"'", ""))
    return (F.when(reply.isNull(), F.lit(None).cast("string"))
            .when(s.isin(*vocab.CATEGORIES), s)
            .otherwise(F.lit(vocab.UNCLASSIFIED)))
