"""The daily schedule as one job: load what is new, report the previous day, archive, then sync the index.

``daily_run`` does one day on the stores as they are. ``replay_daily_schedule`` works a whole range
of days off from the topic's history, as if a run had started at 01:00 Seoul time on each of them.
It needs no run of its own for each day: every message belongs to the first run after its
arrival, so one load fills the stores, and one aggregation makes all reports, each from the
records that had landed by its time.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsriver import vocab
from newsriver.functions import dates
from newsriver.operators import keywords as kw
from newsriver.operators.enrich import Model
from newsriver.plans import index, ingest, report
from newsriver.plans.enrich import Enricher, ReplayedEnricher
from newsriver.session import read_table, warehouse
from newsriver.sinks import tables

LOG = logging.getLogger(__name__)
#: A day before all messages.
FIRST_DAY = date(1970, 1, 1)


def daily_run(spark: SparkSession, root: str, report_date: str = vocab.DEFAULT_REPORT_DATE, wh: str | None = None,
              enricher: Enricher | None = None) -> DataFrame:
    """One day's run; returns the report of ``report_date``. A failed step is logged and stops no other."""
    wh = warehouse(spark, wh)
    steps: list[tuple[str, Callable]] = [
        ("load", lambda: ingest.ingest_news(spark, root, wh, enricher)),
        ("report", lambda: report.daily_keyword_report(spark, root, report_date, wh)),
        ("index sync", lambda: index.reconcile_search_index(spark, root, wh=wh)),
    ]
    for name, step in steps:
        try:
            step()
        except Exception:
            LOG.exception("step %r of the run of %s failed", name, report_date)
    return report.published_reports(spark, wh).filter(F.col("report_date") == F.lit(dates.as_date(report_date)))


def run_date(arrival: Column) -> Column:
    """Date of the first run, at 01:00 Seoul time, that finds what arrived at an instant."""
    return F.date_add(dates.local_date(arrival - F.expr("interval 1 hour")), 1)


def _load_until(loader: ingest.Loader, messages: DataFrame, end: date) -> None:
    """Load the messages that the run of ``end`` finds, after the last load's. A load that was stopped is finished first."""
    def loads(table: str) -> set[date]:
        names = tables.committed_units(loader.spark, f"{loader.wh}/{table}", "load")
        return {date.fromisoformat(n.removeprefix("load=until-")) for n in names if n.startswith("load=until-")}

    done = max(loads("load_audit"), default=FIRST_DAY)
    for until in sorted({day for day in loads("quarantine") if done < day < end} | {end}):
        if until > done:
            loader.load_id = f"until-{until}"
            loader.run(messages.filter(run_date(F.col("broker_ts")).between(F.lit(done + timedelta(days=1)), F.lit(until))))
            done = until


def _landed(spark: SparkSession, wh: str) -> DataFrame:
    """Landed records with the run that landed them: (file_name, run_date, day, keyword_list)."""
    staged, landed = (tables.read_units(spark, f"{wh}/{name}", "load") for name in ("staging", "landing"))
    if staged is None or landed is None:
        return spark.createDataFrame([], "file_name string, run_date date, day date, keyword_list array<string>")
    return staged.join(landed.select("msg_offset"), "msg_offset", "left_semi").select(
        "file_name", run_date(F.col("broker_ts")).alias("run_date"), dates.local_date(F.col("write_date")).alias("day"),
        F.col("keywords").alias("keyword_list"))


def replay_daily_schedule(spark: SparkSession, root: str, start_date: str = "2026-03-03", end_date: str = "2026-03-31",
                          wh: str | None = None, embedding: Model | None = None) -> DataFrame:
    """The reports that daily runs from ``start_date`` to ``end_date`` publish, starting with empty stores.

    Categories and keywords are the language model's recorded replies. A record that landed after its
    day's report never changes it. With a named warehouse, a later call goes on where the last one ended, and
    a repeated one changes nothing.
    """
    wh, start, end = warehouse(spark, wh), dates.as_date(start_date), dates.as_date(end_date)
    loader = ingest.Loader(spark, None, enricher=ReplayedEnricher(spark, root, embedding), wh=wh)
    _load_until(loader, read_table(spark, root, "news_messages"), end)
    reported = F.date_add("day", 1)
    landed = _landed(spark, wh)
    in_time = landed.filter((F.col("run_date") <= reported) & reported.between(F.lit(start), F.lit(end)))
    top = kw.daily_top(kw.daily_counts(in_time)).withColumn("report_date", reported)
    report.publish(spark, wh, top.select("report_date", F.col("day").alias("covered_date"), "rank", "keyword", "count"), start, end)
    last = in_time.agg(F.max(reported)).first()[0]
    if last:  # a day without landed records archives nothing
        report.archive_landing(spark, None, last, wh, among=landed.filter(F.col("run_date") <= F.lit(last)))
    index.reconcile_search_index(spark, None, allow_empty_store=True, wh=wh)
    return report.published_reports(spark, wh).filter(F.col("report_date").between(F.lit(start), F.lit(end)))
