"""Streaming collect: publish each new feed link once, across restarts.

Seen links are keyed state in the query's checkpoint (``applyInPandasWithState``):
the first micro-batch that sights a link emits its earliest sighting in that
batch and marks the link seen; later sightings emit nothing. A link that no poll has
listed for a while is forgotten, so the state doesn't grow with the feeds' history. Each micro-batch
then attaches crawled bodies from a static table and commits its messages under
its batch id, so a replayed batch publishes the same rows once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from newsriver.operators import collect as co
from newsriver.sinks import tables

SIGHTING_SCHEMA = T.StructType([
    T.StructField("link", T.StringType()), T.StructField("feed_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("poll_id", T.LongType()),
    T.StructField("position", T.IntegerType()), T.StructField("title", T.StringType()),
    T.StructField("summary", T.StringType()), T.StructField("author", T.StringType()),
    T.StructField("published", T.StringType())])
STATE_SCHEMA = T.StructType([T.StructField("seen", T.BooleanType())])


def _first_unseen(forget_ms: int):
    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        known, first, last = state.exists, None, 0
        for part in batches:  # one row is kept, however often a link is listed
            if len(part):
                last = max(last, part["fetched_at"].max().value // 1_000_000)
                part = part if first is None else pd.concat([first, part])
                first = part.sort_values(["fetched_at", "poll_id", "position"], kind="stable").head(1)
        if first is None:
            return
        state.update((True,))
        state.setTimeoutTimestamp(max(last, state.getCurrentWatermarkMs()) + forget_ms)
        if not known:
            yield first[[f.name for f in SIGHTING_SCHEMA.fields]]

    return step


def first_sightings(polls: DataFrame, forget_days: int = 60, late: str = "7 days") -> DataFrame:
    """Streaming first sightings: one row per link, and another only after ``forget_days`` in which no poll
    listed it. Polls may come up to ``late`` out of order."""
    decoded = co.decoded_polls(polls.withWatermark("fetched_at", late))
    e = co.entries(decoded).select(*[f.name for f in SIGHTING_SCHEMA.fields])
    return e.groupBy("link").applyInPandasWithState(
        _first_unseen(forget_days * 86_400_000), SIGHTING_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)


def start(polls: DataFrame, contents: DataFrame, topic_table: str, checkpoint: str, trigger: dict | None = None):
    """Start the collect stream: ``polls`` is a streaming DataFrame of feed polls,
    ``contents`` a static (url, content) table; messages go to ``topic_table``
    (one committed unit per micro-batch)."""
    from newsriver.plans.collect import new_messages

    def publish(batch: DataFrame, batch_id: int) -> None:
        msgs = new_messages(batch.drop("feed_id"), contents).select(
            "link", "title", "summary", "published", "author", "content", "value", "fetched_at", "poll_id",
            "position")
        tables.commit_once(msgs, f"{topic_table}/batch={batch_id}")

    w = first_sightings(polls).writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()
