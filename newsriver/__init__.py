"""newsriver: a PySpark engine for a news ingest pipeline.

Feed polls and crawled pages become published messages; messages are parsed,
defaulted, enriched and loaded into an article store, a search index and a
landing zone; the landing zone feeds a daily keyword report; maintenance jobs
archive the landing zone and reconcile the search index against the store.

Every step is a DataFrame -> DataFrame function so that batch jobs and
Structured Streaming micro-batches share one implementation.
"""

__all__ = ["vocab"]
