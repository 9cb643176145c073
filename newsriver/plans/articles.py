"""Analytics over the article store: category mix, output, keyword pairs and topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsriver.functions import dates, text
from newsriver.operators import graph
from newsriver.operators.ranking import by_count_then_key, top_k
from newsriver.session import read_table


def _articles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "news_article")


def category_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored articles per Seoul day and category, with the category's share."""
    a = _articles(spark, root).select(dates.local_date(F.col("write_date")).alias("day"), "category")
    g = a.groupBy("day", "category").agg(F.count(F.lit(1)).alias("articles"))
    share = F.col("articles") / F.sum("articles").over(Window.partitionBy("day"))
    return g.withColumn("share", share.cast("double"))


def writer_daily_output(spark: SparkSession, root: str) -> DataFrame:
    """Articles and distinct categories per writer and Seoul day."""
    a = _articles(spark, root).select("writer", dates.local_date(F.col("write_date")).alias("day"), "category")
    return a.groupBy("writer", "day").agg(F.count(F.lit(1)).alias("articles"),
                                          F.count_distinct("category").alias("categories"))


def top_keywords_by_category(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Each day's ``k`` most frequent stored keywords within each category."""
    a = _articles(spark, root).select(dates.local_date(F.col("write_date")).alias("day"), "category",
                                      F.explode("keywords").alias("keyword"))
    g = a.filter(F.col("keyword").isNotNull()).groupBy("day", "category", "keyword") \
        .agg(F.count(F.lit(1)).alias("count"))
    r = top_k(g, k, by_count_then_key("count", "keyword"), partition_by=["day", "category"])
    return r.select("day", "category", F.col("rank").cast("int"), "keyword", "count")


def keyword_sets(articles: DataFrame) -> DataFrame:
    """Each article's keyword set: stripped, non-empty, distinct, sorted."""
    kws = F.transform(F.coalesce(F.col("keywords"), F.array().cast("array<string>")), text.ustrip)
    kws = F.array_sort(F.array_distinct(F.filter(kws, lambda k: k.isNotNull() & (k != ""))))
    return articles.select("id", kws.alias("kw"))


def cooccurrence(articles: DataFrame, min_articles: int = 2) -> DataFrame:
    """Keyword pairs (a < b) shared by at least ``min_articles`` articles.

    Pairs are formed inside each article's (small, bounded) keyword set, then
    counted with a partially aggregated group-by.
    """
    s = keyword_sets(articles)
    pairs = F.flatten(F.transform(
        F.col("kw"),
        lambda a, i: F.transform(F.slice(F.col("kw"), i + 2, F.greatest(F.size("kw") - i - 1, F.lit(0))),
                                 lambda b: F.struct(a.alias("keyword_a"), b.alias("keyword_b")))))
    p = s.select(F.explode(pairs).alias("p")).select("p.*")
    g = p.groupBy("keyword_a", "keyword_b").agg(F.count(F.lit(1)).alias("articles"))
    return g.filter(F.col("articles") >= min_articles)


def keyword_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Keyword pairs appearing together in at least two stored articles."""
    return cooccurrence(_articles(spark, root))


def keyword_topic_groups(spark: SparkSession, root: str, min_articles: int = 3) -> DataFrame:
    """Connected groups of keywords that co-occur in at least ``min_articles`` articles."""
    edges = cooccurrence(_articles(spark, root), min_articles).select(
        F.col("keyword_a").alias("src"), F.col("keyword_b").alias("dst"))
    comp = graph.connected_components(edges)
    size = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(size, "component").select(F.col("node").alias("keyword"),
                                               F.col("component").alias("group_key"), "group_size")


# Reference SQL (DuckDB, tables as views under their names). Seoul has a fixed +09:00
# offset, so the Seoul date is the UTC instant shifted by nine hours.
CATEGORY_DAILY_COUNTS_SQL = """
WITH a AS (SELECT CAST(make_timestamp(epoch_us(write_date) + 32400000000) AS DATE) AS day, category
           FROM news_article)
SELECT day, category, count(*) AS articles,
       count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM a GROUP BY day, category
"""

WRITER_DAILY_OUTPUT_SQL = """
SELECT writer, CAST(make_timestamp(epoch_us(write_date) + 32400000000) AS DATE) AS day,
       count(*) AS articles, count(DISTINCT category) AS categories
FROM news_article GROUP BY 1, 2
"""

TOP_KEYWORDS_BY_CATEGORY_SQL = """
WITH occ AS (
  SELECT CAST(make_timestamp(epoch_us(write_date) + 32400000000) AS DATE) AS day, category,
         unnest(keywords) AS keyword
  FROM news_article),
c AS (SELECT day, category, keyword, count(*) AS count FROM occ WHERE keyword IS NOT NULL
      GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY day, category ORDER BY count DESC, keyword) AS rank FROM c)
SELECT day, category, CAST(rank AS INTEGER) AS rank, keyword, count FROM r WHERE rank <= 3
"""
