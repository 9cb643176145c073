"""Streaming load: the batch loader applied to each micro-batch of the topic.

Each micro-batch is staged (enriched once) and loaded into store, index and
landing zone under its batch id. A batch replayed after a failure - even one
that failed after its store write but before the other sinks - finds its
committed units and completes only what is missing, so no url is inserted,
indexed or landed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsriver.plans.enrich import Enricher
from newsriver.plans.ingest import Loader


def start(spark: SparkSession, root: str, messages: DataFrame, checkpoint: str, trigger: dict | None = None,
          enricher: Enricher | None = None, stop_after_store: set[int] | None = None, *, wh: str):
    """Start the load stream over ``messages`` (a streaming DataFrame with
    msg_offset, broker_ts, value). Models are fitted once, before the stream.

    ``wh`` is the stores' folder, which must be the same at every start. ``stop_after_store`` names batch ids whose processing should fail right after
    the store commit (used to exercise recovery)."""
    enricher = enricher or Enricher(spark, root, wh)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        ld = Loader(spark, root, load_id=f"batch-{batch_id}", enricher=enricher, wh=wh)
        staged = ld.stage(batch)
        inserted = ld.insert(staged)
        if stop_after_store and batch_id in stop_after_store:
            stop_after_store.discard(batch_id)
            raise RuntimeError(f"stopping after the store write of batch {batch_id}")
        ld.run(batch)

    w = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load_batch)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()
