"""Daily keyword report over the landing zone, its backfill, and landing archiving."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsriver import vocab
from newsriver.functions import dates
from newsriver.operators import keywords as kw
from newsriver.plans import stores
from newsriver.session import read_table, warehouse
from newsriver.sinks import tables
from newsriver.sources.landing import SCAN_COLUMNS, distinct_files, scan_landing
from newsriver.sources.jsontext import decode_landing

REPORT_COLUMNS = ["report_date", "covered_date", "rank", "keyword", "count"]


def landed_records(spark: SparkSession, root: str, report_date: str | None = None, wh: str | None = None) -> DataFrame:
    """Distinct landing records with a readable date (``write_ts``, ``day``), of the day before
    ``report_date`` when one is given. They come from the day index, which takes in new files first."""
    records = stores.landing_index(spark, root, wh)
    if report_date:
        records = records.filter(F.col("day") == F.lit(dates.previous_day(report_date)))
    return distinct_files(records)


def scan_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Landing files decoded into typed rows; exact repeats count once."""
    return scan_landing(read_table(spark, root, "landing_files")).select(*SCAN_COLUMNS)


def previous_day_articles(spark: SparkSession, root: str,
                          report_date: str = vocab.DEFAULT_REPORT_DATE) -> DataFrame:
    """Landed records dated on the day before ``report_date`` (Seoul, half-open)."""
    w = landed_records(spark, root, report_date)
    return w.select("file_name", "link", "title", "write_ts", "keywords")


def keyword_counts(spark: SparkSession, root: str,
                   report_date: str = vocab.DEFAULT_REPORT_DATE) -> DataFrame:
    """Keyword occurrences among the previous day's landed records."""
    return kw.keyword_counts(landed_records(spark, root, report_date))


def top_keywords(spark: SparkSession, root: str, report_date: str = vocab.DEFAULT_REPORT_DATE,
                 k: int = 10) -> DataFrame:
    """The ``k`` most frequent keywords of the day before ``report_date``."""
    return kw.top_keywords(kw.keyword_counts(
        landed_records(spark, root, report_date)), k)


def top_keywords_trimmed(spark: SparkSession, root: str, report_date: str = vocab.DEFAULT_REPORT_DATE,
                         k: int = 10) -> DataFrame:
    """As ``top_keywords`` with each occurrence stripped of surrounding white space."""
    return kw.top_keywords(kw.keyword_counts(
        landed_records(spark, root, report_date), trim=True), k)


def publish(spark: SparkSession, wh: str, rows: DataFrame, start: date, end: date) -> None:
    """Commit the reports of all dates from ``start`` to ``end``, those without a row included."""
    unit = tables.next_unit(spark, f"{wh}/daily_report_dates")
    tables.commit_once(rows, unit.replace("/daily_report_dates/", "/daily_report/"))
    tables.commit_once(spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("report_date")), unit)


def published_reports(spark: SparkSession, wh: str) -> DataFrame:
    """The report table: for each date the rows of its latest report."""
    dates_of = tables.read_units(spark, f"{wh}/daily_report_dates", "run")
    rows = tables.read_units(spark, f"{wh}/daily_report", "run")
    if dates_of is None or rows is None:
        return spark.createDataFrame([], "report_date date, covered_date date, rank int, keyword string, count bigint")
    latest = dates_of.groupBy("report_date").agg(F.max("run").alias("run"))
    return rows.join(latest, ["report_date", "run"]).select(*REPORT_COLUMNS)


def daily_keyword_report(spark: SparkSession, root: str, report_date: str = vocab.DEFAULT_REPORT_DATE,
                         wh: str | None = None) -> DataFrame:
    """Publish ``report_date``'s top ten keywords of the previous day, then archive
    the landed files the report could cover.

    Another run for the date replaces its report and no other. A day without any
    landed record ends the job with no report and no archiving.
    """
    wh, day = warehouse(spark, wh), dates.as_date(report_date)
    records = landed_records(spark, root, report_date, wh).select("keyword_list").cache()
    if not records.isEmpty():
        top = kw.top_keywords(kw.keyword_counts(records), 10)
        publish(spark, wh, top.select(F.lit(day).alias("report_date"), F.lit(day - timedelta(days=1)).alias("covered_date"),
                                       "rank", "keyword", "count"), day, day)
        archive_landing(spark, root, report_date, wh)
    records.unpersist()
    return published_reports(spark, wh).filter(F.col("report_date") == F.lit(day))


def backfill_daily_reports(spark: SparkSession, root: str, start_date: str = "2026-03-03",
                           end_date: str = "2026-03-31", wh: str | None = None) -> DataFrame:
    """The daily report for every date in [start_date, end_date] in one pass.

    All days are counted and ranked together (one aggregation, one per-day top-k)
    instead of one job per date. Every date of the range gets a new report, an empty
    one included.
    """
    wh, start, end = warehouse(spark, wh), dates.as_date(start_date), dates.as_date(end_date)
    within = F.col("report_date").between(F.lit(start), F.lit(end))
    top = kw.daily_top(kw.daily_counts(landed_records(spark, root, wh=wh)))
    rows = (top.withColumn("report_date", F.date_add("day", 1)).filter(within)
            .select("report_date", F.col("day").alias("covered_date"), "rank", "keyword", "count"))
    publish(spark, wh, rows, start, end)
    return published_reports(spark, wh).filter(within)


def archive_landing(spark: SparkSession, root: str | None, report_date: str = vocab.DEFAULT_REPORT_DATE,
                    wh: str | None = None, among: DataFrame | None = None) -> DataFrame:
    """Move landed files dated before ``report_date`` (or unreadable) to a
    day-partitioned archive; returns the files that this run moved. ``among`` has
    the names (file_name) of those that may be moved, by default all.

    A file leaves the live set by being in a committed part of the archive, so files
    that arrive meanwhile stay, and a failed run moves nothing.
    """
    wh = warehouse(spark, wh)
    live = stores.live_landing(spark, root, wh).dropDuplicates(stores.FILE_KEY)
    live = live if among is None else live.join(among.select("file_name"), "file_name", "left_semi")
    ts = F.when(F.col("record.parse_ok"), dates.parse_stored_iso(F.col("record.write_date")))
    archived = (live.withColumn("record", decode_landing(F.col("body"), embedding=False)).withColumn("write_ts", ts)
                .filter(F.col("write_ts").isNull() | (F.col("write_ts") < dates.day_start(report_date)))
                .withColumn("archive_day", dates.local_date(F.col("write_ts")))
                .select(*stores.FILE_KEY, "body", "archive_day"))
    done = tables.commit_once(archived, tables.next_unit(spark, f"{wh}/landing_archive"), partition_by=["archive_day"])
    return done.select("file_name", "modified_at", F.col("archive_day").cast("date"))
