"""Consistency checks between the article store and the search index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsriver.functions import dates

DRIFT_FIELDS = ["title", "writer", "category", "content", "url", "keywords"]


def orphans(docs: DataFrame, article_ids: DataFrame) -> DataFrame:
    """Documents whose id is null or absent from the store. A left anti join keeps
    null ids (they match nothing), unlike ``NOT IN``."""
    return docs.join(article_ids.select("id"), "id", "left_anti")


def missing(articles: DataFrame, docs: DataFrame) -> DataFrame:
    """Stored articles no document points at; null document ids never match."""
    return articles.join(docs.select("id").filter(F.col("id").isNotNull()), "id", "left_anti")


def duplicates(docs: DataFrame) -> DataFrame:
    g = (docs.filter(F.col("id").isNotNull()).groupBy("id")
         .agg(F.count(F.lit(1)).alias("docs"), F.array_sort(F.collect_list("doc_id")).alias("doc_ids")))
    return g.filter(F.col("docs") >= 2)


def drift(docs: DataFrame, articles: DataFrame) -> DataFrame:
    """Documents whose fields differ from their stored article (null-safe)."""
    a = articles.select("id", *[F.col(f).alias(f"a_{f}") for f in DRIFT_FIELDS])
    j = docs.select("doc_id", "id", *DRIFT_FIELDS).join(a, "id")
    diffs = [F.when(~F.col(f).eqNullSafe(F.col(f"a_{f}")), F.lit(f)) for f in DRIFT_FIELDS]
    fields = F.filter(F.array(*diffs), lambda x: x.isNotNull())
    return j.select("doc_id", "id", fields.alias("fields")).filter(F.size("fields") > 0)


def doc_key(*parts: Column, salt: str) -> Column:
    """A 20-character document key derived from the given columns."""
    return F.substring(F.sha2(F.concat_ws("\u001f", F.lit(salt), *[p.cast("string") for p in parts]), 256), 1, 20)


def with_new_doc_ids(df: DataFrame, existing_doc_ids: DataFrame, salt: str) -> DataFrame:
    """Give each row a new 20-character ``doc_id`` never equal to an existing one.

    Keys are SHA-256 prefixes of (salt, id, url); a key that happens to be taken is
    re-derived with a second salt, checked by a join on the (small) new-key side.
    """
    first = df.withColumn("doc_id", doc_key(F.col("id"), F.col("url"), salt=salt))
    taken = existing_doc_ids.select("doc_id").join(first.select("doc_id"), "doc_id", "left_semi") \
        .withColumn("_taken", F.lit(True))
    j = first.join(taken, "doc_id", "left")
    alt = doc_key(F.col("id"), F.col("url"), salt=salt + "/2")
    return j.withColumn("doc_id", F.when(F.col("_taken"), alt).otherwise(F.col("doc_id"))).drop("_taken")


def stored_write_date_text(ts: Column) -> Column:
    """Document date text of a stored instant: Seoul wall time with +09:00."""
    return dates.wall_iso(ts, offset_text="+09:00")
