"""Source mixes: targets are met up to chance, and draws don't depend on partitioning."""

from collections import Counter

from pyspark.sql import functions as F

from llm.mixing import DRAW_MEAN, mix_sources


def test_weights_are_met(spark):
    source = F.when(F.col("id") < 6000, "large").when(F.col("id") < 9000, "middle").when(F.col("id") < 9950, None).otherwise("tiny")
    docs = spark.range(10_000).select(F.col("id").alias("doc_id"), source.alias("source"), F.lit("kept").alias("rate"))
    weights = spark.createDataFrame([("large", 1.0), ("middle", 1.0), (None, 0.0), ("tiny", 2.0), ("absent", 0.0)], "source string, weight double")
    mixed = mix_sources(docs, weights, seed=3)
    rows = [tuple(r) for r in mixed.collect()]
    assert mixed.columns == docs.columns
    count = Counter(s for _, s, _ in rows)
    assert set(count) == {"large", "middle", "tiny"}
    for name, share in (("large", 2500), ("middle", 2500), ("tiny", 5000)):  # tiny: a mean of 100 copies, several draws each
        assert abs(count[name] - share) < 5 * share**0.5
    assert 5000 / 50 > DRAW_MEAN
    assert Counter(rows) == Counter(tuple(r) for r in mix_sources(docs.repartition(7), weights, seed=3).collect())
    assert Counter(rows) != Counter(tuple(r) for r in mix_sources(docs, weights, seed=4).collect())
    order = [i for i, _, _ in rows]
    assert sum(a < b for a, b in zip(order, order[1:])) < 0.6 * len(order)


def test_poisson_counts(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("one").alias("source"))
    copies = Counter(Counter(r.doc_id for r in mix_sources(docs).collect()).values())
    assert abs(copies[1] - 7358) < 400 and abs(copies[2] - 3679) < 300 and abs(copies[3] - 1226) < 180


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None), (None, "a"), (1, "a"), (1, "a")], "doc_id long, source string")
    assert mix_sources(docs, size=50.0).count() > 50
    assert mix_sources(docs.limit(0)).collect() == []
