from datetime import datetime, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newsriver.functions import dates, text


def _one(spark, col, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(col).collect()]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(max_codepoint=0xFFFF, exclude_categories=("Cs",))), min_size=1,
                max_size=20))
def test_ustrip_matches_python_strip(spark, values):
    assert _one(spark, text.ustrip(F.col("v")), values) == [v.strip() for v in values]


def test_slug_cuts_first_then_filters(spark):
    titles = ["a - b_c", "?!", "!" * 49 + "ab", "[속보] 한국 AI·반도체, 3% 성장!"]
    got = _one(spark, text.slug(F.col("v"), 50, True), titles)
    assert got == ["a_-_b_c", "", "a", "속보_한국_AI반도체_3_성장"]


def test_normalize_category(spark):
    replies = [' 경제 ', "카테고리: '정치' 카테고리: 기타", "경제.", "it_과학", "", '카테고리: "스포츠"',
               "'IT_과학'", "경제, 정치", None]
    got = _one(spark, text.normalize_category(F.col("v")), replies)
    assert got == ["경제", "정치", "미분류", "미분류", "미분류", "스포츠", "IT_과학", "미분류", None]


def test_message_dates(spark):
    texts = ["2025-02-10T00:30:00+09:00", "2025-02-10 00:30", "2025-02-10T00:30:00.5Z", "20250210", "2025-02-10",
             "Mon, 10 Feb 2025 00:30:00 +0900", "", "2025", "now", "2025-02-30T00:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "v string").select(dates.parse_message_date(F.col("v")).alias("p"))
    rows = [r["p"] for r in df.collect()]
    utc = timezone.utc
    assert rows[0]["instant"].astimezone(utc) == datetime(2025, 2, 9, 15, 30, tzinfo=utc)
    assert rows[0]["offset_minutes"] == 540 and rows[0]["local_text"] == "2025-02-10T00:30:00+09:00"
    assert rows[1]["offset_minutes"] is None and rows[1]["local_text"] == "2025-02-10T00:30:00"
    assert rows[2]["offset_minutes"] == 0 and rows[2]["local_text"] == "2025-02-10T00:30:00.500000+00:00"
    assert rows[3]["local_text"] == "2025-02-10T00:00:00" and rows[4]["local_text"] == "2025-02-10T00:00:00"
    assert all(r["instant"] is None for r in rows[5:])


def test_day_window_is_half_open(spark):
    texts = ["2025-02-10T00:00:00+09:00", "2025-02-10T23:59:59.999999+09:00", "2025-02-11T00:00:00+09:00"]
    df = spark.createDataFrame([(t,) for t in texts], "v string").withColumn("t", dates.parse_stored_iso(F.col("v")))
    start, end = dates.day_start("2025-02-10"), dates.day_start("2025-02-11")
    kept = [r["v"] for r in df.filter((F.col("t") >= start) & (F.col("t") < end)).collect()]
    assert kept == texts[:2]
