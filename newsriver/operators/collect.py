"""Collect side: feed entries, first sightings, crawled bodies and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsriver.functions import dates
from newsriver.sources.feeds import decode_feed
from newsriver.sources.pages import extract_body

ENTRY_FIELDS = ["title", "link", "summary", "author", "published"]
SIGHTING = ["fetched_at", "poll_id", "position"]


def decoded_polls(polls: DataFrame) -> DataFrame:
    """Polls with ``parsed`` (whole document well-formed) and ``entries``."""
    return polls.select("poll_id", "feed_id", "fetched_at", "http_status", "xml",
                        decode_feed(F.col("xml")).alias("_f")) \
        .select("poll_id", "feed_id", "fetched_at", "http_status",
                F.col("xml").isNotNull().alias("has_xml"),
                F.col("_f.parsed").alias("parsed"), F.col("_f.entries").alias("entries"))


def entries(decoded: DataFrame) -> DataFrame:
    """One row per kept entry: poll, feed, fetch time, position and five fields."""
    return decoded.select("poll_id", "feed_id", "fetched_at", F.inline("entries"))


def first_sightings(entry_rows: DataFrame) -> DataFrame:
    """One row per distinct link from its first sighting (fetch time, poll, position).

    ``min_by`` aggregates partially before the shuffle, so a link seen in every
    poll (a live-briefing link) sends one row per map partition, not per poll.
    """
    key = F.struct(*SIGHTING)
    row = F.struct("feed_id", *SIGHTING, *[f for f in ENTRY_FIELDS if f != "link"])
    g = entry_rows.groupBy("link").agg(F.min_by(row, key).alias("first"))
    return g.select("link", "first.*")


def fetched_contents(fetches: DataFrame) -> DataFrame:
    """Per URL: body of the earliest successful fetch (ties by fetch_id), "" when
    none succeeded; that fetch's status, else the latest fetch's; fetch count.

    Only ids and statuses are aggregated; the winning page's HTML is joined back
    by fetch id and parsed once, so pages never travel through the aggregation.
    """
    ok = F.col("http_status").between(200, 299)
    key = F.struct("fetched_at", "fetch_id")
    g = fetches.groupBy("url").agg(
        F.min_by(F.when(ok, F.col("fetch_id")), F.when(ok, key)).alias("win_id"),
        F.min_by(F.when(ok, F.col("http_status")), F.when(ok, key)).alias("win_status"),
        F.max_by("http_status", key).alias("last_status"),
        F.count(F.lit(1)).alias("fetches"))
    pages = fetches.filter(ok).select(F.col("fetch_id").alias("win_id"), "html")
    won = g.join(pages, "win_id").select("url", F.coalesce(extract_body(F.col("html"))["body"], F.lit("")).alias("content"),
                                         F.col("win_status").cast("int").alias("http_status"), "fetches")
    lost = g.filter("win_id is null").select("url", F.lit("").alias("content"), F.col("last_status").cast("int").alias("http_status"), "fetches")
    return won.unionByName(lost)


def message_value(df: DataFrame) -> DataFrame:
    """Add ``value``: the six message fields as a JSON object (nulls kept)."""
    s = F.struct("title", "link", "summary", "published", "author", "content")
    return df.withColumn("value", F.to_json(s, {"ignoreNullFields": "false"}))


def seen_growth(polls: DataFrame, firsts: DataFrame) -> DataFrame:
    """Per poll: links first sighted in it and the running distinct-link total.

    The running sum is computed in two levels (per-day totals, then within each
    day) so no single task orders every poll.
    """
    new = firsts.groupBy("poll_id").agg(F.count(F.lit(1)).alias("new_links"))
    p = (polls.select("poll_id", "fetched_at").join(new, "poll_id", "left")
         .withColumn("new_links", F.coalesce("new_links", F.lit(0)).cast("bigint"))
         .withColumn("_day", F.to_date(dates.local_wall(F.col("fetched_at"), "UTC"))))
    per_day = p.groupBy("_day").agg(F.sum("new_links").alias("_day_new"))
    before = per_day.withColumn(
        "_before", F.coalesce(F.sum("_day_new").over(
            Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = Window.partitionBy("_day").orderBy("fetched_at", "poll_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (p.join(before.select("_day", "_before"), "_day")
            .withColumn("seen_links", (F.col("_before") + F.sum("new_links").over(within)).cast("bigint"))
            .select("poll_id", "fetched_at", "new_links", "seen_links"))
