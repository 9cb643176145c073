"""Queries over the message topic: parsing, quarantine, dates and monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsriver import vocab
from newsriver.functions import dates
from newsriver.operators import messages as msg
from newsriver.operators.sequence import with_previous
from newsriver.session import read_table, warehouse
from newsriver.sinks import tables

REASONS = ["null_value", "not_json", "not_object", "missing_field", "wrong_type"]


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "news_messages")


def parse_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each message parsed into the six article fields, flagged valid or not."""
    return msg.parse(_messages(spark, root)).select(
        "msg_offset", "parse_ok", "title", "link", "summary", "published", "author", "content")


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("parse_ok")).select("msg_offset", "broker_ts", "value", "reason")


def quarantine_messages(spark: SparkSession, root: str, wh: str | None = None) -> DataFrame:
    """Every message that cannot be loaded with its first failure; the rows are
    committed to the quarantine table as a unit of their own."""
    rows = quarantine_rows(msg.parse(_messages(spark, root)))
    return tables.commit_once(rows, tables.next_unit(spark, f"{warehouse(spark, wh)}/quarantined"))


def parse_write_dates(spark: SparkSession, root: str,
                      ingest_ts: str = vocab.DEFAULT_INGEST_TS) -> DataFrame:
    """Publication text of each valid message as instant, offset and ISO text."""
    d = msg.with_dates(msg.parse(_messages(spark, root)).filter(F.col("parse_ok")), ingest_ts)
    return d.select("msg_offset", "published", "write_date", "offset_minutes", "is_fallback", "iso_text")


def clean_messages(spark: SparkSession, root: str,
                   ingest_ts: str = vocab.DEFAULT_INGEST_TS) -> DataFrame:
    """Valid messages with the loader's defaults applied."""
    return msg.cleaned(_messages(spark, root), ingest_ts).select(
        "msg_offset", "broker_ts", "title", "url", "writer", "content", "write_date", "is_fallback")


def landing_file_names(spark: SparkSession, root: str,
                       ingest_ts: str = vocab.DEFAULT_INGEST_TS) -> DataFrame:
    """The landing file name each message (placeholder included) would get."""
    d = msg.with_dates(msg.parse(_messages(spark, root)), ingest_ts)
    return d.select("msg_offset", msg.landing_file_name(F.col("title"), F.col("iso_text")).alias("file_name"))


def late_messages(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages that arrived after the report for their Seoul day ran
    (01:00 Seoul on the next day)."""
    c = msg.cleaned(_messages(spark, root)).filter(~F.col("is_fallback"))
    run_at = dates.report_time(dates.local_date(F.col("write_date")))
    lag_h = (F.unix_micros("broker_ts") - F.unix_micros("write_date")) / F.lit(3.6e9)
    return (c.filter(F.col("broker_ts") >= run_at)
            .select("msg_offset", "url", "write_date", "broker_ts", lag_h.cast("double").alias("lag_hours")))


def replayed_links(spark: SparkSession, root: str) -> DataFrame:
    """Links sent more than once, with how much the repeats differ."""
    c = msg.cleaned(_messages(spark, root))
    g = c.groupBy("url").agg(
        F.count(F.lit(1)).alias("messages"),
        # A SHA-256 stands in for the raw text so the distinct count does not shuffle bodies.
        F.count_distinct(F.sha2(F.coalesce("value", F.lit("")), 256)).alias("distinct_values"),
        F.count_distinct("title").alias("distinct_titles"),
        F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"),
        F.min("broker_ts").alias("first_ts"), F.max("broker_ts").alias("last_ts"))
    return g.filter(F.col("messages") >= 2)


def retitled_articles(spark: SparkSession, root: str) -> DataFrame:
    """Links whose valid messages carried more than one title."""
    c = msg.cleaned(_messages(spark, root))
    c = c.withColumn("file_name", msg.landing_file_name(F.col("title"), F.col("iso_text")))
    g = c.groupBy("url").agg(
        F.count_distinct("title").alias("titles"),
        F.min_by("title", msg.arrival_key()).alias("first_title"),
        F.max_by("title", msg.arrival_key()).alias("last_title"),
        F.count_distinct("file_name").alias("file_names"))
    return g.filter(F.col("titles") >= 2)


def article_versions(spark: SparkSession, root: str, wh: str | None = None) -> DataFrame:
    """Edit history of every link: a version begins where title, writer or content differs from the
    message before. The history is committed to the warehouse as a unit of its own.

    Messages are compared by a hash of the three texts, which are joined to the versions at the end.
    """
    texts = ["title", "writer", "content"]
    c = msg.cleaned(_messages(spark, root)).select("msg_offset", "broker_ts", "url", *texts)
    digest = F.sha2(F.to_json(F.struct(*texts), {"ignoreNullFields": "false"}), 256)
    sent = with_previous(c.select("msg_offset", "broker_ts", "url", digest.alias("digest")), "url", msg.ARRIVAL, "digest")
    begun = sent.filter(F.col("previous").isNull() | (F.col("previous.digest") != F.col("digest")))
    begun = begun.select("url", "msg_offset", "broker_ts", F.col("seq").alias("place"))
    begun = with_previous(begun, "url", ["place"], "place")
    following = begun.select(F.col("previous.place").alias("place"), F.col("place").alias("next_place"), F.col("broker_ts").alias("valid_to"))
    ends = sent.groupBy("url").agg((F.max("seq") + 1).alias("end"))
    first = begun.groupBy("url").agg(F.min("seq").alias("first"))
    rows = (begun.join(following, "place", "left").join(ends, "url").join(first, "url").join(c.select("msg_offset", *texts), "msg_offset")
            .select("url", (F.col("seq") - F.col("first") + 1).alias("version"), *texts, F.col("broker_ts").alias("valid_from"), "valid_to",
                    (F.coalesce("next_place", "end") - F.col("place")).alias("messages")))
    return tables.commit_once(rows, tables.next_unit(spark, f"{warehouse(spark, wh)}/article_versions"))


def landing_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Landing names claimed by several links; only the first arrival is landed."""
    c = msg.cleaned(_messages(spark, root))
    c = c.withColumn("file_name", msg.landing_file_name(F.col("title"), F.col("iso_text")))
    g = c.groupBy("file_name").agg(
        F.count_distinct("url").alias("links"), F.count(F.lit(1)).alias("messages"),
        F.min_by("url", msg.arrival_key()).alias("winner_url"))
    return g.filter(F.col("links") >= 2)


def validation_summary_daily(spark: SparkSession, root: str) -> DataFrame:
    """Messages per Seoul day of arrival by validation outcome."""
    d = msg.with_dates(msg.parse(_messages(spark, root)))
    d = d.withColumn("day", dates.local_date(F.col("broker_ts")))
    aggs = [F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("parse_ok")).alias("valid")]
    aggs += [F.count_if(F.col("reason") == r).alias(r) for r in REASONS]
    aggs.append(F.count_if(F.col("parse_ok") & F.col("is_fallback")).alias("fallback_dates"))
    return d.groupBy("day").agg(*aggs)


def approx_ingest_lag(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate daily percentiles of arrival delay (rank error 1/``accuracy``)."""
    c = msg.cleaned(_messages(spark, root)).filter(~F.col("is_fallback"))
    lag = (F.unix_micros("broker_ts") - F.unix_micros("write_date")) / F.lit(1e6)
    c = c.select(dates.local_date(F.col("broker_ts")).alias("day"), lag.cast("double").alias("lag_s"))
    q = F.percentile_approx("lag_s", [0.5, 0.9, 0.99], accuracy)
    g = c.groupBy("day").agg(F.count(F.lit(1)).alias("messages"), q.alias("q"))
    return g.select("day", "messages", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p90_s"),
                    F.col("q")[2].alias("p99_s"))
