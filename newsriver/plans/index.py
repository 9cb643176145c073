"""Search index maintenance: orphans, reconciliation, repair, duplicates, drift."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsriver.operators import store
from newsriver.operators.load import DOCUMENT_COLUMNS
from newsriver.plans import stores
from newsriver.session import checkpoint_root, read_table, warehouse
from newsriver.sinks import tables
from newsriver.sinks.bulk import Send, sent
from newsriver.sources.landing import decode_files

LOG = logging.getLogger(__name__)


def orphan_search_docs(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose article is gone from the store, or that carry no id."""
    docs = read_table(spark, root, "search_docs").select("doc_id", "id")
    return store.orphans(docs, read_table(spark, root, "news_article")).select("doc_id", "id")


def reconcile_search_index(spark: SparkSession, root: str | None, allow_empty_store: bool = False, wh: str | None = None) -> DataFrame:
    """Delete orphaned documents; returns the index after the job.

    Documents are snapshotted before store ids are read, so an article inserted
    meanwhile cannot be mistaken for a missing one. The whole index is checked.
    An empty store would orphan every document, so it is refused unless
    ``allow_empty_store``.
    """
    wh = warehouse(spark, wh)
    checkpoint_root(spark)
    snapshot = stores.search_index(spark, root, wh).select("doc_id", "id", "url").checkpoint()
    ids = stores.articles(spark, root, wh).select("id")
    if ids.isEmpty() and not allow_empty_store:
        raise RuntimeError("the article store is empty; refusing to prune the whole index")
    pruned = tables.commit_once(store.orphans(snapshot.select("doc_id", "id"), ids).select("doc_id"),
                                tables.next_unit(spark, f"{wh}/search_pruned"))
    return snapshot.join(pruned, "doc_id", "left_anti")


def missing_search_docs(spark: SparkSession, root: str, wh: str | None = None) -> DataFrame:
    """Stored articles that no search document points at."""
    gone = store.missing(stores.articles(spark, root, wh), stores.search_index(spark, root, wh))
    return gone.select("id", "url", "title", "write_date")


def rebuilt_documents(articles: DataFrame) -> DataFrame:
    """The fields of stored articles' documents, made anew from the stored rows."""
    return articles.select("id", "title", "writer", store.stored_write_date_text(F.col("write_date")).alias("write_date"),
                           "category", "content", "url", "keywords", "embedding")


def repair_search_index(spark: SparkSession, root: str, wh: str | None = None) -> DataFrame:
    """Add a document, rebuilt from the stored row, for every article that has none."""
    wh = warehouse(spark, wh)
    unit = tables.next_unit(spark, f"{wh}/search_repairs")
    docs = stores.search_index(spark, root, wh)
    rebuilt = rebuilt_documents(store.missing(stores.articles(spark, root, wh), docs))
    return tables.commit_once(store.with_new_doc_ids(rebuilt, docs, salt=unit.rpartition("/")[2]).select(*DOCUMENT_COLUMNS), unit)


def mirror_search_index(spark: SparkSession, root: str, allow_empty_store: bool = False, wh: str | None = None,
                        send: Send | None = None) -> DataFrame:
    """Bring the index into agreement with the article store; returns the changes (action, doc_id, id).

    Each article keeps its document with the smallest ``doc_id``, updated if a field differs, or gets
    one; all other documents go. ``send`` writes changes to an index elsewhere, in bulk. Those that it
    reports as failed are logged with their error, stay as they were in the view of the index, and so
    are made again by the next run. New documents get the same ``doc_id`` each time, so a change that
    had arrived after all does no harm. An empty store is refused unless ``allow_empty_store``.
    """
    wh = warehouse(spark, wh)
    checkpoint_root(spark)
    docs, articles = stores.search_index(spark, root, wh), stores.articles(spark, root, wh)
    if articles.isEmpty() and not allow_empty_store:
        raise RuntimeError("the article store is empty; refusing to delete the whole index")
    first = docs.join(articles.select("id"), "id", "left_semi").groupBy("id").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    gone = docs.select("doc_id", "id").join(first, "doc_id", "left_anti")
    drifted = store.drift(docs.join(first.select("doc_id"), "doc_id", "left_semi"), articles).select("doc_id", "id")
    added = store.with_new_doc_ids(store.missing(articles, docs).select("id", "url"), docs, salt="mirror").select("doc_id", "id")
    written = drifted.withColumn("action", F.lit("update")).unionByName(added.withColumn("action", F.lit("add")))
    changes = written.join(rebuilt_documents(articles), "id").unionByName(gone.withColumn("action", F.lit("delete")), allowMissingColumns=True)
    unit = tables.next_unit(spark, f"{wh}/search_mirror")
    done = tables.commit_once(sent(changes.select("action", *DOCUMENT_COLUMNS), send), unit)
    failed = done.filter("error is not null").groupBy("action").agg(F.count("*").alias("n"), F.first("error").alias("error")).collect()
    for row in failed:
        LOG.warning("%d changes of kind %s failed, as with %s", row.n, row.action, row.error)
    return done.select("action", F.when(F.col("action") != "add", F.col("doc_id")).alias("doc_id"), "id")


def duplicate_search_docs(spark: SparkSession, root: str) -> DataFrame:
    """Article ids indexed by more than one document."""
    return store.duplicates(read_table(spark, root, "search_docs"))


def search_doc_drift(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose fields no longer match their stored article."""
    return store.drift(read_table(spark, root, "search_docs"), read_table(spark, root, "news_article"))


def store_consistency_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per agreement metric between store, index and landing zone."""
    checkpoint_root(spark)
    articles = read_table(spark, root, "news_article").select("id", "url")
    docs = read_table(spark, root, "search_docs").select("doc_id", "id")
    landed = (decode_files(read_table(spark, root, "landing_files"), embedding=False)
              .filter(F.col("parse_ok") & F.col("link").isNotNull()).select(F.col("link").alias("url")).distinct().checkpoint())

    def metric(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("value")).select(F.lit(name).alias("metric"), "value")

    parts = [
        metric("articles", articles),
        metric("documents", docs),
        metric("orphan_documents", store.orphans(docs, articles)),
        metric("null_id_documents", docs.filter(F.col("id").isNull())),
        metric("missing_documents", store.missing(articles, docs)),
        metric("duplicated_ids", store.duplicates(docs)),
        metric("landed_links_not_stored", landed.join(articles, "url", "left_anti")),
        metric("stored_urls_not_landed", articles.join(landed, "url", "left_anti")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB, tables as views under their names) for the checks above.
ORPHAN_SEARCH_DOCS_SQL = """
SELECT d.doc_id, d.id FROM search_docs d
WHERE d.id IS NULL OR NOT EXISTS (SELECT 1 FROM news_article a WHERE a.id = d.id)
"""

MISSING_SEARCH_DOCS_SQL = """
SELECT a.id, a.url, a.title, a.write_date FROM news_article a
WHERE NOT EXISTS (SELECT 1 FROM search_docs d WHERE d.id = a.id)
"""

DUPLICATE_SEARCH_DOCS_SQL = """
SELECT id, count(*) AS docs, list_sort(list(doc_id)) AS doc_ids
FROM search_docs WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""

SEARCH_DOC_DRIFT_SQL = """
SELECT doc_id, id, fields FROM (
  SELECT d.doc_id, d.id, list_filter([
    CASE WHEN d.title IS DISTINCT FROM a.title THEN 'title' END,
    CASE WHEN d.writer IS DISTINCT FROM a.writer THEN 'writer' END,
    CASE WHEN d.category IS DISTINCT FROM a.category THEN 'category' END,
    CASE WHEN d.content IS DISTINCT FROM a.content THEN 'content' END,
    CASE WHEN d.url IS DISTINCT FROM a.url THEN 'url' END,
    CASE WHEN d.keywords IS DISTINCT FROM a.keywords THEN 'keywords' END], lambda x: x IS NOT NULL) AS fields
  FROM search_docs d JOIN news_article a ON d.id = a.id)
WHERE len(fields) > 0
"""
