"""What the stores hold at this moment.

A store is an input table, plus the rows that jobs have committed to a warehouse folder, minus
the rows that jobs have removed. Jobs only ever add units, so rows that arrive in the input
between two runs are part of the next one, and no reader sees half a change.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsriver.session import checkpoint_root, read_table, ship_package, table_path
from newsriver.sinks import tables
from newsriver.sources.landing_index import landed_records

FILE_KEY = ["file_name", "modified_at", "body_sha"]
ARTICLES = ("id bigint, url string, title string, writer string, write_date timestamp, category string, content string, "
            "keywords array<string>, embedding array<float>")
DOCUMENTS = ("doc_id string, id bigint, title string, writer string, write_date string, category string, content string, url string, "
             "keywords array<string>, embedding array<float>")
FILES = "file_name string, modified_at timestamp, body string"


def _base(spark: SparkSession, root: str | None, name: str, schema: str) -> DataFrame:
    """An input table's columns of ``schema``; without a root, the store begins empty."""
    return spark.createDataFrame([], schema) if root is None else read_table(spark, root, name).select(*[c.split()[0] for c in schema.split(", ")])


def _with_units(base: DataFrame, wh: str | None, *units: tuple[str, str], exclude: str | None = None) -> DataFrame:
    for table, prefix in units if wh else ():
        more = tables.read_units(base.sparkSession, f"{wh}/{table}", prefix, exclude=exclude)
        base = base if more is None else base.unionByName(more.select(base.columns))
    return base


def articles(spark: SparkSession, root: str | None, wh: str | None = None, exclude: str | None = None) -> DataFrame:
    """The article store, with updated rows in place of the old ones; ``exclude`` leaves one load out."""
    base = _base(spark, root, "news_article", ARTICLES)
    rows = _with_units(base, wh, ("store", "load"), exclude=exclude)
    changed = tables.read_units(spark, f"{wh}/store_updates", "run") if wh else None
    if changed is None:
        return rows
    latest = changed.groupBy("id").agg(F.max_by(F.struct(*[c for c in rows.columns if c != "id"]), "run").alias("c")).select("id", "c.*")
    return rows.join(latest, "id", "left_anti").select(rows.columns).unionByName(latest)


def search_index(spark: SparkSession, root: str | None, wh: str | None = None) -> DataFrame:
    """The search index, with documents of loads and repairs, mirrored changes, and without pruned ones."""
    base = _base(spark, root, "search_docs", DOCUMENTS)
    docs = _with_units(base, wh, ("search_appended", "load"), ("search_repairs", "run"))
    changes = tables.read_units(spark, f"{wh}/search_mirror", "run") if wh else None
    if changes is not None:
        latest = changes.filter("error is null").groupBy("doc_id").agg(F.max_by(F.struct("action", *[c for c in docs.columns if c != "doc_id"]), "run").alias("c"))
        docs = docs.join(latest, "doc_id", "left_anti").select(docs.columns).unionByName(
            latest.select("doc_id", "c.*").filter("action != 'delete'").select(docs.columns))
    pruned = tables.read_units(spark, f"{wh}/search_pruned", "run") if wh else None
    return docs if pruned is None else docs.join(pruned.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def landing_files(spark: SparkSession, root: str | None, wh: str | None = None) -> DataFrame:
    """Every file ever landed, archived ones included: (file_name, modified_at, body)."""
    base = _base(spark, root, "landing_files", FILES)
    return _with_units(base, wh, ("landing", "load"))


def landing_index(spark: SparkSession, root: str, wh: str | None = None) -> DataFrame:
    """The dated records of every file ever landed, from stored indexes by day: one beside the shared
    checkpoints for the input table, and one in the warehouse for what was loaded there."""
    ship_package(spark)
    table = table_path(root, "landing_files")
    index = f"{checkpoint_root(spark).rstrip('/')}/newsriver-landing-index/{hashlib.sha256(table.encode()).hexdigest()[:16]}"
    records = landed_records(spark, [table], index)
    loads = [f"{wh}/landing/{name}" for name in tables.committed_units(spark, f"{wh}/landing", "load")] if wh else []
    return records.unionByName(landed_records(spark, loads, f"{wh}/landing_index")) if loads else records


def live_landing(spark: SparkSession, root: str | None, wh: str | None = None) -> DataFrame:
    """Landed files that are not archived yet, with ``body_sha``, the digest of their body."""
    files = landing_files(spark, root, wh).withColumn("body_sha", F.sha2("body", 256))
    archived = tables.read_units(spark, f"{wh}/landing_archive", "run") if wh else None
    return files if archived is None else files.join(archived.select(*FILE_KEY).distinct(), FILE_KEY, "left_anti").select(files.columns)
