"""Recover what the store lacks: articles that only the feeds have, those with failed embeddings, bodies that were
crawled late, or the whole store from the landing zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsriver.functions import dates
from newsriver.functions.text import ustrip
from newsriver.operators import enrich as en
from newsriver.operators import load, store
from newsriver.operators import messages as msg
from newsriver.operators.sequence import number_rows
from newsriver.plans import collect, stores
from newsriver.plans.enrich import Enricher, fitted_embedder
from newsriver.plans.index import rebuilt_documents
from newsriver.plans.ingest import Loader
from newsriver.plans.trends import store_reasons
from newsriver.session import checkpoint_root, read_table, warehouse
from newsriver.sinks import tables
from newsriver.sinks.bulk import Send, sent
from newsriver.sources.jsontext import decode_landing


def load_missed_articles(spark: SparkSession, root: str, wh: str | None = None, enricher: Enricher | None = None) -> DataFrame:
    """Load what the feeds listed but the store lacks, straight from polls and crawled pages; returns the new articles.

    Collected messages wait in the warehouse until a load has finished with them, and a load that was stopped
    is finished first.
    """
    wh = warehouse(spark, wh)
    collect.collect_news(spark, root, wh)
    topic = tables.read_units(spark, f"{wh}/topic", "run")

    def loads(table: str) -> set[int]:
        names = (n.removeprefix("load=") for n in tables.committed_units(spark, f"{wh}/{table}", "load"))
        return {int(n.removeprefix("missed-")) for n in names if n.startswith("missed-")}

    done, last = max(loads("load_audit"), default=0), topic.agg(F.max("run")).first()[0] or 0
    loader, found = Loader(spark, root, enricher=enricher, wh=wh), spark.createDataFrame([], stores.ARTICLES)
    arrived = F.timestamp_seconds(F.lit(0))  # the same for all, so they are loaded in order of their number
    for until in sorted({n for n in loads("quarantine") if n < last} | {last}):
        if until > done:
            loader.load_id = f"missed-{until}"
            waiting = topic.filter((F.col("run") > done) & (F.col("run") <= until))
            loaded = loader.run(waiting.select(F.col("seq").alias("msg_offset"), arrived.alias("broker_ts"), "value"))
            found, done = found.unionByName(loaded["inserted"].select(found.columns)), until
    return found.select("id", "url", "title", "writer", "write_date", "content")


def first_landed(spark: SparkSession, root: str, wh: str, wanted: Column) -> DataFrame:
    """The earliest landed record of every link, among the dated ones whose reasons for rejection are ``wanted``."""
    files = stores.landing_files(spark, root, wh).withColumn("r", decode_landing(F.col("body")))
    rows = files.select("file_name", "modified_at", "body", "r.*").filter("parse_ok").withColumn("reasons", store_reasons()).filter(wanted)
    rows = rows.withColumn("write_ts", dates.parse_stored_iso(F.col("write_date"))).filter("write_ts is not null")
    record = F.struct("title", "writer", "category", "content", F.col("write_ts").alias("write_date"), F.col("write_date").alias("iso_text"),
                      F.coalesce("keyword_list", F.array().cast("array<string>")).alias("keywords"),
                      F.get_json_object("body", "$.embedding").alias("embedding_text"))
    first = rows.groupBy(F.col("link").alias("url")).agg(F.min_by(record, F.struct("modified_at", "file_name", "body")).alias("r"))
    return first.select("url", "r.*")


def recover_rejected_articles(spark: SparkSession, root: str, wh: str | None = None) -> DataFrame:
    """Store and index landed articles that were rejected only for their failed embedding, with a new one."""
    wh = warehouse(spark, wh)
    before = stores.articles(spark, root, wh)
    lost = first_landed(spark, root, wh, F.col("reasons") == F.array(F.lit("embedding_width"))).join(before.select("url"), "url", "left_anti")
    embedded = en.embed(fitted_embedder(spark, root), lost.drop("embedding_text"), "content")
    top = before.agg(F.max("id")).first()[0] or 0
    unit = tables.next_unit(spark, f"{wh}/recovered").rpartition("=")[2]
    numbered = number_rows(embedded, [F.col("url")], start=top + 1, col="id").select(*load.ARTICLE_COLUMNS, "iso_text")
    stored = tables.commit_once(numbered, f"{wh}/store/load=recovered-{unit}")
    docs = load.documents(stored, stores.search_index(spark, root, wh).select("doc_id"), salt=f"recovered:{unit}")
    tables.commit_once(docs, f"{wh}/search_appended/load=recovered-{unit}")
    tables.commit_once(stored.select("id"), f"{wh}/recovered/run={unit}")
    return stored.select(*load.ARTICLE_COLUMNS)


def late_bodies(spark: SparkSession, root: str, articles: DataFrame) -> DataFrame:
    """(id, body): crawled bodies of articles that hold only the summary of a message sent without one."""
    messages = msg.parse(read_table(spark, root, "news_messages")).filter("parse_ok and coalesce(content, '') = ''")
    summaries = messages.select(F.col("link").alias("url"), F.col("summary").alias("content")).distinct()
    crawled = collect.fetched_contents(spark, root).select("url", F.col("content").alias("body")).filter(ustrip(F.col("body")) != "")
    short = articles.select("id", "url", "content").join(summaries, ["url", "content"], "left_semi")
    return short.join(crawled, "url").filter("body != content").select("id", "body")


def backfill_article_bodies(spark: SparkSession, root: str, wh: str | None = None, enricher: Enricher | None = None,
                            send: Send | None = None) -> DataFrame:
    """Give articles that hold only their feed summary the body that a crawl has since delivered; returns (id, url, content).

    Category, keywords and embedding are made anew from the body; where a model fails, the old value stays.
    Documents are rewritten before the store, so a run that was stopped in between is made up for by the next.
    ``send`` writes them to an index elsewhere, too; an article whose document it reports as failed waits for the next run.
    """
    wh = warehouse(spark, wh)
    checkpoint_root(spark)
    before = stores.articles(spark, root, wh)
    old = before.select("id", "url", "title", "writer", "write_date", *[F.col(c).alias(f"old_{c}") for c in ("category", "keywords", "embedding")])
    found = old.join(late_bodies(spark, root, before), "id").withColumnRenamed("body", "content")
    inputs = found.withColumn("msg_offset", F.col("id")).withColumn("model_input", en.truncate(F.col("content"))["model_input"]).checkpoint()
    rows = (enricher or Enricher(spark, root, wh)).apply(inputs)
    kept = [F.when(F.col(f"{c}_failed"), F.col(f"old_{c}")).otherwise(F.col(c)).alias(c) for c in ("category", "keywords", "embedding")]
    repaired = rows.select("id", "url", "title", "writer", "write_date", "content", *kept).checkpoint()
    docs = stores.search_index(spark, root, wh).select("doc_id", "id").join(rebuilt_documents(repaired), "id")
    changes = docs.select(F.lit("update").alias("action"), *load.DOCUMENT_COLUMNS)
    written = tables.commit_once(sent(changes, send), tables.next_unit(spark, f"{wh}/search_mirror"))
    stored = repaired.join(written.filter("error is not null").select("id"), "id", "left_anti").select(*load.ARTICLE_COLUMNS)
    return tables.commit_once(stored, tables.next_unit(spark, f"{wh}/store_updates")).select("id", "url", "content")


def restore_article_store(spark: SparkSession, root: str, wh: str | None = None) -> DataFrame:
    """Rebuild the article store from the landing zone, with the ids by which the search index knows the articles.

    An id whose documents carry several urls is not trusted. Articles that the index doesn't know get new
    ids above all of its own, and a document.
    """
    wh = warehouse(spark, wh)
    path = f"{wh}/restored_store"
    docs = read_table(spark, root, "search_docs").select("doc_id", "id", "url")
    if not tables.committed(spark, path):
        landed = first_landed(spark, root, wh, F.size("reasons") == 0)
        named = docs.filter("id is not null").groupBy("id").agg(F.min("url").alias("url"), F.max("url").alias("other")).filter("url = other")
        known = landed.join(named.groupBy("url").agg(F.min("id").alias("index_id")), "url", "left")
        known = known.withColumn("embedding", F.from_json("embedding_text", "array<float>")).drop("embedding_text", "iso_text")
        top = docs.agg(F.max("id")).first()[0] or 0
        new = number_rows(known.filter("index_id is null"), [F.col("url")], start=top + 1, col="id")
        rows = known.filter("index_id is not null").withColumn("id", F.col("index_id")).unionByName(new)
        tables.commit_once(rows.select("id", "index_id", *load.ARTICLE_COLUMNS[1:]), path)
    restored = spark.read.parquet(path)
    unknown = rebuilt_documents(store.missing(restored, docs))
    tables.commit_once(store.with_new_doc_ids(unknown, docs, salt="restored").select(*load.DOCUMENT_COLUMNS), f"{wh}/restored_documents")
    return restored
