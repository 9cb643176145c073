"""Keyword reports for any period from one small summary a day.

A day's summary holds a frequent-items sketch, a distinct-count sketch and the exact number of
occurrences. Sketches merge, so weeks and months need no landing record again. A day is
summarised anew when its number of records has changed, from its own partition of the day index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsriver.operators.ranking import by_count_then_key, top_k
from newsriver.plans import stores
from newsriver.session import warehouse
from newsriver.sinks import tables
from newsriver.sources.landing import distinct_files, keyword_occurrences

#: Keywords that a sketch keeps, at most 300 kB. Counts miss by less than a two-thousandth of the occurrences.
TRACKED = 10_000


def refresh_summaries(spark: SparkSession, root: str, wh: str) -> DataFrame:
    """Summarise the days that have new records; returns each day's latest summary (day, top, variety, occurrences)."""
    index = stores.landing_index(spark, root, wh)
    sizes = index.groupBy("day").agg(F.count("*").alias("records"))
    known = tables.read_units(spark, f"{wh}/keyword_summaries", "run")
    if known is not None:
        sizes = sizes.join(known.groupBy("day").agg(F.max_by("records", "run").alias("records")), ["day", "records"], "left_anti")
    changed = {row.day: row.records for row in sizes.collect()}
    if changed:
        occurrences = keyword_occurrences(distinct_files(index.filter(F.col("day").isin(list(changed)))), "day")
        made = occurrences.groupBy("day").agg(F.expr(f"approx_top_k_accumulate(keyword, {TRACKED})").alias("top"),
                                              F.hll_sketch_agg("keyword", 14).alias("variety"), F.count("*").alias("occurrences"))
        days = spark.createDataFrame(list(changed.items()), "day date, records bigint")
        tables.commit_once(days.join(made, "day", "left"), tables.next_unit(spark, f"{wh}/keyword_summaries"))
        known = tables.read_units(spark, f"{wh}/keyword_summaries", "run")
    if known is None:
        return spark.createDataFrame([], "day date").select("day", F.lit(None).alias("top"), F.lit(None).alias("variety"), F.lit(0).alias("occurrences"))
    latest = known.groupBy("day").agg(F.max("run").alias("run"))
    return known.join(latest, ["day", "run"]).select("day", "top", "variety", "occurrences").filter("occurrences > 0")


def keyword_period_reports(spark: SparkSession, root: str, wh: str | None = None, k: int = 10) -> DataFrame:
    """Top keywords and keyword variety of every week (from Monday) and month, from the daily summaries alone."""
    days = refresh_summaries(spark, root, warehouse(spark, wh))
    if days.isEmpty():
        return spark.createDataFrame([], "period string, first_day date, keyword string, approx_count bigint, occurrences bigint, distinct_keywords bigint")
    period = F.explode(F.array(F.lit("week"), F.lit("month"))).alias("period")
    days = days.select("*", period).withColumn("first_day", F.when(F.col("period") == "week", F.trunc("day", "week")).otherwise(F.trunc("day", "month")))
    merged = days.groupBy("period", "first_day").agg(
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(top, {TRACKED}), {k})").alias("top"),
        F.hll_sketch_estimate(F.hll_union_agg("variety")).alias("distinct_keywords"), F.sum("occurrences").alias("occurrences"))
    rows = merged.select("period", "first_day", "occurrences", "distinct_keywords", F.explode("top").alias("t")).select(
        "period", "first_day", F.col("t.item").alias("keyword"), F.col("t.count").alias("approx_count"), "occurrences", "distinct_keywords")
    ranked = top_k(rows, k, by_count_then_key("approx_count", "keyword"), ["period", "first_day"])
    return ranked.select("period", "first_day", "keyword", "approx_count", "occurrences", "distinct_keywords")
