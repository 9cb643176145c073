"""Keyword trend queries over the whole landing history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsriver import vocab
from newsriver.functions import dates, text
from newsriver.operators import keywords as kw
from newsriver.operators.ranking import by_count_then_key, top_k
from newsriver.plans.report import landed_records
from newsriver.session import read_table
from newsriver.sources.landing import keyword_occurrences, scan_landing


def _daily(spark: SparkSession, root: str) -> DataFrame:
    return kw.daily_counts(landed_records(spark, root))


def keyword_trends(spark: SparkSession, root: str) -> DataFrame:
    """Daily keyword counts with a trailing seven-day total."""
    return kw.trends(_daily(spark, root)).select("day", "keyword", "count", "count_7d")


def keyword_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """First and last day of each keyword, on how many days, how often."""
    return kw.first_seen(_daily(spark, root))


def keyword_variant_groups(spark: SparkSession, root: str) -> DataFrame:
    """Keywords counted apart only because of surrounding spaces or letter case."""
    return kw.variant_groups(_daily(spark, root)).select("day", "folded", "variants", "occurrences")


def rising_keywords(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each day's keywords whose count grew most over the previous day."""
    return kw.rising(_daily(spark, root), k)


def approx_distinct_keywords(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Exact occurrences and a HyperLogLog++ estimate of distinct keywords per day."""
    occ = keyword_occurrences(landed_records(spark, root), "day")
    return occ.groupBy(F.col("day").alias("covered_date")).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.approx_count_distinct("keyword", rsd).alias("distinct_keywords"))


def approx_top_keywords(spark: SparkSession, root: str, k: int = 10, counters: int = 10_000) -> DataFrame:
    """Each day's ``k`` most frequent keywords from Spark's frequent-items sketch, which
    keeps at most ``counters`` keywords of a day in memory and merges across partitions."""
    occ = keyword_occurrences(landed_records(spark, root), "day")
    top = occ.groupBy("day").agg(F.expr(f"approx_top_k(keyword, {k}, {counters})").alias("top"))
    return top.select(F.col("day").alias("covered_date"), F.explode("top").alias("t")).select(
        "covered_date", F.col("t.item").alias("keyword"), F.col("t.count").alias("approx_count"))


def report_corrections(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Ranks and counts of published daily top tens that changed with files landed after the report.

    The report on a day ran at 01:00 Seoul time of the next. One pass counts both states.
    """
    records = landed_records(spark, root)
    in_time = F.col("modified_at") < dates.report_time(F.col("day"))
    counts = (keyword_occurrences(records.withColumn("in_time", in_time), "day", "in_time").groupBy("day", "keyword")
              .agg(F.count_if("in_time").alias("published_count"), F.count("*").alias("corrected_count")))
    both = ["day", "keyword", "published_count", "corrected_count"]
    tops = [top_k(counts.filter(F.col(f"{name}_count") > 0), k, by_count_then_key(f"{name}_count", "keyword"), ["day"])
            .select(*both, *[(F.col("rank") if name == own else F.lit(None)).cast("int").alias(f"{own}_rank") for own in ("published", "corrected")])
            for name in ("published", "corrected")]
    ranks = [F.max(f"{name}_rank").alias(f"{name}_rank") for name in ("published", "corrected")]
    return (tops[0].unionByName(tops[1]).groupBy(*both).agg(*ranks)
            .filter(~F.col("published_rank").eqNullSafe(F.col("corrected_rank")) | (F.col("published_count") != F.col("corrected_count")))
            .select(F.col("day").alias("covered_date"), "keyword", "published_rank", "published_count", "corrected_rank", "corrected_count"))


def keyword_reply_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per day, how many landed keyword lists hold items with a leading space, or empty items."""
    lists = landed_records(spark, root).filter("keyword_list is not null").select(
        "day", F.exists("keyword_list", text.leads_with_space).alias("spaced"), F.exists("keyword_list", lambda k: k == "").alias("empty"))
    return lists.groupBy("day").agg(
        F.count("*").alias("lists"), F.count_if("spaced").alias("leading_space"), F.count_if("empty").alias("empty_item"),
        F.count_if(F.col("spaced") | F.col("empty")).alias("affected")).withColumn("share", F.col("affected") / F.col("lists"))


def store_reasons() -> Column:
    """Every reason for which the article store would reject a decoded landing record; none if it is accepted."""
    L = F.char_length
    checks = [
        ("title_missing", F.col("title").isNull()),
        ("title_too_long", L("title") > vocab.TITLE_MAX),
        ("writer_missing", F.col("writer").isNull()),
        ("writer_too_long", L("writer") > vocab.WRITER_MAX),
        ("category_missing", F.col("category").isNull()),
        ("category_too_long", L("category") > vocab.CATEGORY_MAX),
        ("content_missing", F.col("content").isNull()),
        ("url_missing", F.col("link").isNull()),
        ("url_too_long", L("link") > vocab.URL_MAX),
        ("date_missing", F.col("write_date").isNull()),
        ("embedding_width", ~(F.coalesce(F.col("embedding_width") == vocab.EMBEDDING_DIM, F.lit(False))
                              & F.coalesce(F.col("embedding_numeric"), F.lit(False)))),
    ]
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Landed records the article store would reject, with every reason."""
    s = scan_landing(read_table(spark, root, "landing_files")).filter(F.col("parse_ok"))
    return s.select("file_name", "modified_at", "link", store_reasons().alias("reasons")) \
        .withColumn("accepted", F.size("reasons") == 0)
