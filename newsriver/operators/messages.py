"""Topic messages: strict parsing, validation outcome, loader defaults and dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsriver import vocab
from newsriver.functions import dates, text
from newsriver.sources.jsontext import MESSAGE_FIELDS, decode_message

# Arrival order on the topic.
ARRIVAL = ["broker_ts", "msg_offset"]

_PLACEHOLDER = {"title": vocab.PLACEHOLDER_TITLE, "link": "", "summary": vocab.PLACEHOLDER_SUMMARY,
                "published": "", "author": "", "content": ""}


def arrival_key() -> Column:
    return F.struct(*ARRIVAL)


def parse(messages: DataFrame) -> DataFrame:
    """Decode each message: ``parse_ok``, ``reason`` (first failure, null when
    valid) and the six fields; invalid messages carry the fixed placeholder."""
    d = messages.select("msg_offset", "broker_ts", "value", decode_message(F.col("value")).alias("m"))
    ok = F.col("m.reason").isNull()
    cols = [F.when(ok, F.col(f"m.{f}")).otherwise(F.lit(_PLACEHOLDER[f])).alias(f) for f in MESSAGE_FIELDS]
    return d.select("msg_offset", "broker_ts", "value", ok.alias("parse_ok"),
                    F.col("m.reason").alias("reason"), *cols)


def with_dates(parsed: DataFrame, ingest_ts: str = vocab.DEFAULT_INGEST_TS) -> DataFrame:
    """Add ``write_date`` (instant), ``offset_minutes``, ``is_fallback`` and
    ``iso_text``; unreadable dates fall back to ``ingest_ts``."""
    p = dates.parse_message_date(F.col("published"))
    ingest = dates.instant_lit(ingest_ts)
    fallback = p["instant"].isNull()
    return (parsed.withColumn("_p", p)
            .withColumn("is_fallback", fallback)
            .withColumn("write_date", F.coalesce(F.col("_p.instant"), ingest))
            .withColumn("offset_minutes", F.col("_p.offset_minutes"))
            .withColumn("iso_text", F.when(fallback, dates.wall_iso(ingest)).otherwise(F.col("_p.local_text")))
            .drop("_p"))


def clean(dated_valid: DataFrame) -> DataFrame:
    """Loader defaults: writer falls back to Unknown, content to the summary; the
    link becomes ``url``. No trimming or normalisation."""
    return (dated_valid
            .withColumn("writer", F.when(F.coalesce(F.col("author"), F.lit("")) != "", F.col("author"))
                        .otherwise(F.lit(vocab.UNKNOWN_WRITER)))
            .withColumn("content", F.when(F.coalesce(F.col("content"), F.lit("")) != "", F.col("content"))
                        .otherwise(F.col("summary")))
            .withColumnRenamed("link", "url"))


def landing_file_name(title: Column, iso_text: Column) -> Column:
    """``yyyyMMdd_<slug>.json`` on the article's own wall-clock date."""
    day = F.regexp_replace(F.substring(iso_text, 1, 10), "-", "")
    return F.concat(day, F.lit("_"), text.slug(title, 50, spaces_to_underscore=True), F.lit(".json"))


def cleaned(messages: DataFrame, ingest_ts: str = vocab.DEFAULT_INGEST_TS) -> DataFrame:
    """Valid messages with dates and defaults applied."""
    return clean(with_dates(parse(messages).filter(F.col("parse_ok")), ingest_ts))
