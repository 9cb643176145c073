"""The day index of landing files. The landed records are made up for the test."""

import json
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from newsriver.plans import report, stores
from newsriver.sources import landing_index


def land(spark, root, mode="append", **files):
    rows = [(f"{name}.json", datetime(2026, 3, 20, tzinfo=timezone.utc), text if isinstance(text, str) else json.dumps(
        {"title": name, "link": name, "write_date": text[0], "keywords": json.dumps(text[1])})) for name, text in files.items()]
    df = spark.createDataFrame(rows, "file_name string, modified_at timestamp, body string")
    df.coalesce(1).write.mode(mode).parquet(f"{root}/landing_files.parquet")


def top(spark, root, day="2026-03-15"):
    return [(r.keyword, r["count"]) for r in report.top_keywords(spark, root, day).collect()]


def test_files_are_decoded_once_and_late_ones_count(spark, tmp_path, monkeypatch):
    root, decoded = str(tmp_path), []
    real = landing_index.decode_files
    monkeypatch.setattr(landing_index, "decode_files", lambda files, embedding: decoded.append(len(files.inputFiles())) or real(files, embedding))
    land(spark, root, a=("2026-03-14T09:00:00+09:00", ["x", "y", "x"]), b=("2026-03-15T00:00:00", ["z"]), c="{cut", d=("soon", ["w"]))
    land(spark, root, a=("2026-03-14T09:00:00+09:00", ["x", "y", "x"]))  # listed twice
    assert top(spark, root) == [("x", 2), ("y", 1)] and top(spark, root, "2026-03-16") == [("z", 1)]
    land(spark, root, late=("2026-03-13T23:00:00Z", ["y", "y"]))
    assert top(spark, root) == [("y", 3), ("x", 2)]
    assert decoded == [2, 1]
    land(spark, root, mode="overwrite", e=("2026-03-14T09:00:00", ["new"]))
    assert top(spark, root) == [("new", 1)]


def test_a_report_reads_one_day(spark, sf01_root):
    day = stores.landing_index(spark, sf01_root).groupBy("day").count().orderBy(F.desc("count")).first().day
    plan = stores.landing_index(spark, sf01_root).filter(F.col("day") == F.lit(day))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    assert isinstance(day, date)


@pytest.mark.parametrize("body", ["", "[]"])
def test_table_without_a_dated_record(spark, tmp_path, body):
    land(spark, str(tmp_path), a=body)
    assert top(spark, str(tmp_path)) == [] and top(spark, str(tmp_path)) == []
