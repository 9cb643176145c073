"""Streaming keyword report: each day's top ten kept current as landing files arrive.

Files are decoded as they arrive; exact repeats are dropped with checkpointed
de-duplication state; (day, keyword) counts are a checkpointed streaming
aggregation, so late files still count and a restart counts nothing twice. Each
micro-batch publishes the current daily top ten as a new table version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsriver.operators import keywords as kw
from newsriver.sinks import tables
from newsriver.sources.landing import decode_files, keyword_occurrences


def daily_counts(landing_stream: DataFrame) -> DataFrame:
    d = decode_files(landing_stream, embedding=False).filter(F.col("write_ts").isNotNull())
    d = d.dropDuplicates(["file_name", "modified_at", "body_sha"])
    return keyword_occurrences(d, "day").groupBy("day", "keyword").agg(F.count(F.lit(1)).alias("count"))


def start(landing_stream: DataFrame, report_table: str, checkpoint: str, k: int = 10, trigger: dict | None = None):
    """Start the stream; every batch publishes (covered_date, rank, keyword, count)
    as the newest version of ``report_table``."""

    def publish(counts: DataFrame, batch_id: int) -> None:
        top = kw.daily_top(counts, k).select(F.col("day").alias("covered_date"), "rank", "keyword", "count")
        tables.publish_version(top, report_table)

    w = (daily_counts(landing_stream).writeStream.outputMode("complete")
         .option("checkpointLocation", checkpoint).foreachBatch(publish))
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()
