"""Follow the feeds as a stream, and record how long each link stays listed.

Every micro-batch continues the periods that were open after the one before it. Periods that no
later poll can extend are stored for good and leave the state, so it holds only links that the
feeds still list, or did a short while ago. State and results are committed by batch, and a batch that is
replayed after a failure finds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsriver.operators import collect as co
from newsriver.sinks import tables

PERIOD = "link string, listed_from timestamp, listed_to timestamp, polls bigint, title string"


def extend_periods(before: DataFrame, sightings: DataFrame, gap: str) -> DataFrame:
    """Periods (PERIOD) of earlier ones and later sightings (link, fetched_at, poll_id, position, title).

    Sightings of a link belong together while each comes at most ``gap`` after the one before.
    """
    seen = (sightings.groupBy("link", "fetched_at", "poll_id").agg(F.min_by("title", "position").alias("title"))
            .select("link", F.col("fetched_at").alias("listed_from"), F.col("fetched_at").alias("listed_to"), F.lit(1).cast("bigint").alias("polls"), "title", "poll_id"))
    rows = before.withColumn("poll_id", F.lit(None).cast("bigint")).unionByName(seen)
    order = Window.partitionBy("link").orderBy("listed_from", F.col("poll_id").asc_nulls_first())
    apart = F.coalesce(F.col("listed_from") - F.lag("listed_to").over(order) > F.expr(f"interval {gap}"), F.lit(True))
    numbered = rows.withColumn("apart", apart.cast("int")).withColumn("number", F.sum("apart").over(order))
    return numbered.groupBy("link", "number").agg(
        F.min("listed_from").alias("listed_from"), F.max("listed_to").alias("listed_to"), F.sum("polls").alias("polls"),
        F.min_by("title", F.struct("listed_from", "poll_id")).alias("title")).drop("number")


def start(polls: DataFrame, table: str, checkpoint: str, gap: str = "48 hours", trigger: dict | None = None):
    """Start the stream; polls come in order of ``fetched_at``. ``listing_periods`` reads its result."""
    spark = polls.sparkSession

    def follow(batch: DataFrame, batch_id: int) -> None:
        sightings = co.entries(co.decoded_polls(batch)).select("link", "fetched_at", "poll_id", "position", "title")
        periods = extend_periods(_open_periods(spark, table, batch_id), sightings, gap)
        now = batch.agg(F.max("fetched_at")).first()[0]
        over = F.coalesce(F.lit(now) - F.col("listed_to") > F.expr(f"interval {gap}"), F.lit(False))
        tables.commit_once(periods.withColumn("over", over), f"{table}/batch={batch_id}", partition_by=["over"])

    return (polls.writeStream.option("checkpointLocation", checkpoint).foreachBatch(follow)
            .trigger(**(trigger or {"availableNow": True})).start())


def _open_periods(spark: SparkSession, table: str, batch_id: int | None = None) -> DataFrame:
    """Periods that were open after the last batch, or after the last one before ``batch_id``."""
    done = [int(n.split("=")[1]) for n in tables.committed_units(spark, table, "batch")]
    last = max((n for n in done if batch_id is None or n < batch_id), default=None)
    path = f"{table}/batch={last}/over=false"
    return spark.read.schema(PERIOD).parquet(path) if last is not None and tables.exists(spark, path) else spark.createDataFrame([], PERIOD)


def listing_periods(spark: SparkSession, table: str) -> DataFrame:
    """Every link's listing periods, those still open included."""
    rows = tables.read_units(spark, table, "batch")
    still_open = _open_periods(spark, table)
    return still_open if rows is None else rows.filter("over = 'true'").select(still_open.columns).unionByName(still_open)
