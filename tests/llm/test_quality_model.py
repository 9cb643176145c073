"""Accuracy of the quality classifier on labels that it has not seen."""

import pytest
from pyspark.sql import functions as F

from llm.quality_model import fit_model, quality_score


def test_held_out_accuracy(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_model(docs, labels.filter(~held_out))
    judged = docs.join(labels.filter(held_out), "doc_id").select("quality", quality_score(F.col("text"), model, docs))
    rows = judged.collect()
    assert len(rows) > 500
    assert sum((r.score >= 0.7) == (r.quality == 1) for r in rows) >= 0.97 * len(rows)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "long " * 50_000, 0), (3, "twice", 0), (None, "x", 0)],
                                 "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(1, 1), (2, None), (3, 0), (9, 1), (None, 1)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        scores = [r.score for r in docs.select(quality_score(F.col("text"), fit_model(docs, known), docs)).collect()]
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert scores == [pytest.approx(0.5)] * 5
