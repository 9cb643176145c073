"""Keyword aggregates over landed records: the daily report and its companions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsriver.functions import text
from newsriver.operators.ranking import by_count_then_key, top_k
from newsriver.sources.landing import keyword_occurrences


def keyword_counts(records: DataFrame, trim: bool = False) -> DataFrame:
    """Occurrences per exact keyword (a keyword listed twice counts twice).

    ``trim`` strips Unicode white space first and drops occurrences left empty.
    """
    occ = keyword_occurrences(records)
    if trim:
        occ = occ.select(text.ustrip(F.col("keyword")).alias("keyword")).filter(F.col("keyword") != "")
    return occ.groupBy("keyword").agg(F.count(F.lit(1)).alias("count"))


def top_keywords(counts: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(counts, k, by_count_then_key("count", "keyword"))
    return ranked.select(F.col("rank").cast("int"), "keyword", "count")


def daily_counts(records: DataFrame) -> DataFrame:
    """(day, keyword, count) over all dated records."""
    return (keyword_occurrences(records, "day")
            .groupBy("day", "keyword").agg(F.count(F.lit(1)).alias("count")))


def daily_top(counts: DataFrame, k: int = 10) -> DataFrame:
    """Each day's ``k`` most frequent keywords: (day, rank, keyword, count)."""
    ranked = top_k(counts, k, by_count_then_key("count", "keyword"), partition_by=["day"])
    return ranked.select("day", F.col("rank").cast("int"), "keyword", "count")


def trends(counts: DataFrame, days: int = 7) -> DataFrame:
    """Daily counts with a trailing ``days``-day total per keyword (missing days are 0)."""
    w = (Window.partitionBy("keyword").orderBy(F.unix_date("day"))
         .rangeBetween(-(days - 1), 0))
    return counts.withColumn("count_7d", F.sum("count").over(w))


def first_seen(counts: DataFrame) -> DataFrame:
    return counts.groupBy("keyword").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("days"), F.sum("count").alias("occurrences"))


def variant_groups(counts: DataFrame) -> DataFrame:
    """Keywords that differ only by surrounding white space or letter case, per day."""
    folded = counts.withColumn("folded", F.lower(text.ustrip(F.col("keyword"))))
    g = folded.groupBy("day", "folded").agg(
        F.array_sort(F.collect_list("keyword")).alias("variants"),
        F.sum("count").alias("occurrences"))
    return g.filter(F.size("variants") >= 2)


def rising(counts: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` keywords whose count grew most over the previous day."""
    prev = counts.select(F.date_add("day", 1).alias("day"), "keyword",
                         F.col("count").alias("previous_count"))
    j = (counts.join(prev, ["day", "keyword"], "left")
         .withColumn("previous_count", F.coalesce("previous_count", F.lit(0)).cast("bigint"))
         .withColumn("increase", F.col("count") - F.col("previous_count"))
         .filter((F.col("count") > 0) & (F.col("increase") > 0)))
    ranked = top_k(j, k, [F.col("increase").desc(), F.col("count").desc(), F.col("keyword").asc()],
                   partition_by=["day"])
    return ranked.select("day", F.col("rank").cast("int"), "keyword", "count", "previous_count", "increase")
