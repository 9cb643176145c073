"""Load job: parse, default and enrich topic messages once, then load the article
store, the search index and the landing zone from that one staged batch.

Each sink is committed per load id (a batch run or a micro-batch id): a rerun
finds the commits and changes nothing, and every sink reads the same staged,
enriched rows, so model output cannot differ between sinks. Store ids are
committed before the index reads them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsriver.operators import enrich as en
from newsriver.operators import load
from newsriver.operators import messages as msg
from newsriver.plans import enrich as enrich_plan
from newsriver.plans import stores
from newsriver.plans.topic import quarantine_rows
from newsriver.session import checkpoint_root, read_table, warehouse
from newsriver.sinks import tables

LOG = logging.getLogger(__name__)
STAGED_COLUMNS = ["msg_offset", "broker_ts", "value", "title", "url", "summary", "writer", "content",
                  "write_date", "is_fallback", "iso_text", "file_name", "model_input", "category", "keywords",
                  "embedding", "category_failed", "keywords_failed", "embedding_failed"]


class Loader:
    """The stores one load writes to: those of a data root, or empty ones without it, and a warehouse's additions."""

    def __init__(self, spark: SparkSession, root: str | None, load_id: str | None = None,
                 enricher: enrich_plan.Enricher | enrich_plan.ReplayedEnricher | None = None, wh: str | None = None):
        self.spark, self.root, self.load_id = spark, root, load_id
        self.wh = warehouse(spark, wh)
        self._enricher = enricher

    def _loads(self, table: str) -> set[int]:
        """Last messages of the batch loads that have committed to a table."""
        names = (n.split("=", 1)[1] for n in tables.committed_units(self.spark, f"{self.wh}/{table}", "load"))
        return {int(n) for n in names if n.isdigit()}

    def new_messages(self, messages: DataFrame) -> DataFrame:
        """Messages after the last load, which is finished first if it was stopped half-way.

        A load is named after its last message. So an interrupted load is taken up again with the
        messages it had, whatever has arrived since, and one without new messages finds its work done.
        """
        done = max(self._loads("load_audit"), default=-1)
        last = messages.agg(F.greatest(F.coalesce(F.max("msg_offset"), F.lit(done)), F.lit(done))).first()[0]

        def until(end: int) -> DataFrame:
            self.load_id = str(end)
            return messages.filter((F.col("msg_offset") > done) & (F.col("msg_offset") <= end))

        for stopped in sorted(n for n in self._loads("quarantine") if done < n < last):
            LOG.warning("finishing load %s, which was stopped", stopped)
            self.run(until(stopped))
            done = stopped
        return until(last)

    @property
    def enricher(self) -> enrich_plan.Enricher:
        if self._enricher is None:
            self._enricher = enrich_plan.Enricher(self.spark, self.root, self.wh)
        return self._enricher

    def unit(self, table: str) -> str:
        return f"{self.wh}/{table}/load={self.load_id}"

    # ---- state as of before this load
    def store_before(self) -> DataFrame:
        return stores.articles(self.spark, self.root, self.wh, exclude=self.load_id)

    def doc_ids_before(self) -> DataFrame:
        return stores.search_index(self.spark, self.root, self.wh).select("doc_id")

    def landed_names_before(self) -> DataFrame:
        return stores.landing_files(self.spark, self.root, self.wh).select("file_name")

    # ---- steps
    def stage(self, messages: DataFrame) -> DataFrame:
        """Quarantine invalid messages and stage the enriched valid ones, once."""
        parsed = msg.parse(messages)
        tables.commit_once(quarantine_rows(parsed), self.unit("quarantine"))
        path = self.unit("staging")
        if not tables.committed(self.spark, path):
            valid = msg.clean(msg.with_dates(parsed.filter(F.col("parse_ok"))))
            valid = valid.withColumn("file_name", msg.landing_file_name(F.col("title"), F.col("iso_text")))
            valid = valid.withColumn("model_input", en.truncate(F.col("content"))["model_input"])
            checkpoint_root(self.spark)
            staged = self.enricher.apply(valid.checkpoint())  # decoded once for all steps
            tables.commit_once(staged.select(*STAGED_COLUMNS), path)
        return self.spark.read.parquet(path)

    def insert(self, staged: DataFrame) -> DataFrame:
        path = self.unit("store")
        if not tables.committed(self.spark, path):
            before = self.store_before()
            max_id = before.agg(F.max("id")).first()[0] or 0
            new = load.new_articles(staged, before.select("url"), int(max_id))
            tables.commit_once(new.select(*load.ARTICLE_COLUMNS, "msg_offset", "iso_text"), path)
        return self.spark.read.parquet(path)

    def index(self, inserted: DataFrame) -> DataFrame:
        docs = load.documents(inserted, self.doc_ids_before(), salt=f"load:{self.load_id}")
        return tables.commit_once(docs, self.unit("search_appended"))

    def land(self, staged: DataFrame) -> DataFrame:
        recs = load.landing_records(staged, self.landed_names_before())
        return tables.commit_once(recs, self.unit("landing"), partition_by=["day"])

    def audit(self, staged: DataFrame, inserted: DataFrame, indexed: DataFrame | None, landed: DataFrame) -> DataFrame:
        quarantined = self.spark.read.schema("msg_offset bigint, broker_ts timestamp, value string, reason string") \
            .parquet(self.unit("quarantine"))
        rows = load.audit(quarantined, staged, inserted, indexed, landed).withColumn("run_id", F.lit(self.load_id))
        return tables.commit_once(rows, self.unit("load_audit"))

    def run(self, messages: DataFrame) -> dict[str, DataFrame | None]:
        """Every sink in order: quarantine, staging, store, index, landing, audit.

        A failed index write is logged and stops no other sink; ``repair_search_index`` adds
        the missing documents.
        """
        staged = self.stage(messages)
        inserted = self.insert(staged)
        try:
            indexed = self.index(inserted)
        except Exception:
            LOG.exception("search index write of load %s failed", self.load_id)
            indexed = None
        landed = self.land(staged)
        audit = self.audit(staged, inserted, indexed, landed)
        return {"staged": staged, "inserted": inserted, "documents": indexed, "landed": landed, "audit": audit}


def _loader(spark: SparkSession, root: str, wh: str | None, enricher: enrich_plan.Enricher | None = None) -> tuple[Loader, DataFrame]:
    loader = Loader(spark, root, enricher=enricher, wh=wh)
    return loader, loader.new_messages(read_table(spark, root, "news_messages"))


def insert_new_articles(spark: SparkSession, root: str, wh: str | None = None) -> DataFrame:
    """Store the first acceptable message of each new link; existing rows untouched."""
    ld, messages = _loader(spark, root, wh)
    return ld.insert(ld.stage(messages)).select(*load.INSERT_COLUMNS)


def index_new_articles(spark: SparkSession, root: str, wh: str | None = None) -> DataFrame:
    """One new search document per article this load inserted."""
    ld, messages = _loader(spark, root, wh)
    return ld.index(ld.insert(ld.stage(messages)))


def land_articles(spark: SparkSession, root: str, wh: str | None = None) -> DataFrame:
    """Landing records of this load: first message per new file name."""
    ld, messages = _loader(spark, root, wh)
    return ld.land(ld.stage(messages)).select(*load.LANDING_COLUMNS)


def ingest_news(spark: SparkSession, root: str, wh: str | None = None, enricher: enrich_plan.Enricher | None = None) -> DataFrame:
    """Load the messages that arrived since the last run; returns the article table after it."""
    ld, messages = _loader(spark, root, wh, enricher)
    ld.run(messages)
    return stores.articles(spark, root, ld.wh)


def load_audit(spark: SparkSession, root: str, wh: str | None = None) -> DataFrame:
    """Outcome counts per load stage for the batch load."""
    ld, messages = _loader(spark, root, wh)
    return ld.run(messages)["audit"].select("stage", "outcome", "rows")
