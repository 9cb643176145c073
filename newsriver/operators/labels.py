"""Editor labels: normalisation and the gold label of each article link."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsriver import vocab
from newsriver.functions import text


def normalized(labels: DataFrame) -> DataFrame:
    return labels.withColumn("category", text.normalize_category(F.col("label_text")))


def gold(labels: DataFrame) -> DataFrame:
    """(url, gold): the most frequent normalised label of each link, ties to the
    label written earliest; null and unclassified labels are ignored."""
    n = normalized(labels).filter(F.col("category").isNotNull() & (F.col("category") != vocab.UNCLASSIFIED))
    per = n.groupBy("url", "category").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("labeled_at", "label_id")).alias("first"))
    return per.groupBy("url").agg(
        F.min_by("category", F.struct((-F.col("n")).alias("neg_n"), F.col("first"))).alias("gold"))


def held_out(url) -> F.Column:
    """A link is held out from training when its MD5 starts with 0, 1 or 2."""
    return F.substring(F.md5(url), 1, 1).isin("0", "1", "2")
