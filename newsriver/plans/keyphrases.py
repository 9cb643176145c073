"""Model-free keyword rankings over the article store: TF-IDF and TextRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsriver.functions import text
from newsriver.operators import textrank
from newsriver.operators.ranking import top_k
from newsriver.session import read_table


def tfidf_keywords(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Each stored article's ``k`` highest tf x ln(N/df) tokens."""
    a = read_table(spark, root, "news_article").select("id", "content")
    n = a.count()
    t = a.select("id", F.explode(text.tokens(F.col("content"))).alias("keyword"))
    tf = t.groupBy("id", "keyword").agg(F.count(F.lit(1)).alias("tf"))
    df = tf.groupBy("keyword").agg(F.count(F.lit(1)).alias("df"))
    scored = tf.join(df, "keyword").withColumn(
        "score", (F.col("tf") * F.log(F.lit(float(n)) / F.col("df"))).cast("double"))
    r = top_k(scored, k, [F.col("score").desc(), F.col("keyword").asc()], partition_by=["id"])
    return r.select("id", F.col("rank").cast("int"), "keyword", "score")


def textrank_keywords(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Each stored article's ``k`` top tokens by PageRank on its word-adjacency graph."""
    a = read_table(spark, root, "news_article").select("id", text.tokens(F.col("content")).alias("tokens"))
    return textrank.rank(a, k)
