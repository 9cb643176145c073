"""Load steps: acceptance, insert-if-absent with new ids, documents, landing records, audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsriver import vocab
from newsriver.operators import messages as msg
from newsriver.operators import store
from newsriver.operators.sequence import number_rows

ARTICLE_COLUMNS = ["id", "url", "title", "writer", "write_date", "category", "content", "keywords", "embedding"]
DOCUMENT_COLUMNS = ["doc_id", "id", "title", "writer", "write_date", "category", "content", "url", "keywords", "embedding"]
INSERT_COLUMNS = ["id", "url", "msg_offset", "title", "writer", "write_date", "content"]
LANDING_COLUMNS = ["file_name", "msg_offset", "title", "writer", "write_date", "category", "content", "link",
                   "keywords", "embedding"]


def accepted(staged: DataFrame) -> DataFrame:
    """Adds ``accepted``: the store's column limits hold and the embedding exists."""
    ok = ((F.char_length("title") <= vocab.TITLE_MAX) & (F.char_length("url") <= vocab.URL_MAX)
          & (F.char_length("writer") <= vocab.WRITER_MAX) & ~F.col("embedding_failed"))
    return staged.withColumn("accepted", F.coalesce(ok, F.lit(False)))


def first_per_key(df: DataFrame, key: str) -> DataFrame:
    """The first row per ``key`` in arrival order (partial aggregation: a hot key
    sends one candidate per map partition through the shuffle)."""
    cols = [c for c in df.columns if c != key]
    g = df.groupBy(key).agg(F.min_by(F.struct(*cols), msg.arrival_key()).alias("_first"))
    return g.select(key, "_first.*")


def new_articles(staged: DataFrame, existing_urls: DataFrame, max_id: int) -> DataFrame:
    """Insert-if-absent on url: the first accepted row per url, unless the url is
    stored already; ids continue after ``max_id`` in arrival order. Rejected rows
    never claim a url."""
    cand = first_per_key(accepted(staged).filter(F.col("accepted")), "url")
    fresh = cand.join(existing_urls.select("url"), "url", "left_anti")
    return number_rows(fresh, [F.col(c) for c in msg.ARRIVAL], start=max_id + 1, col="id")


def documents(inserted: DataFrame, existing_doc_ids: DataFrame, salt: str) -> DataFrame:
    """One search document per inserted article."""
    docs = inserted.select("id", "title", "writer", F.col("iso_text").alias("write_date"), "category",
                           "content", "url", "keywords", "embedding")
    return store.with_new_doc_ids(docs, existing_doc_ids, salt).select(*DOCUMENT_COLUMNS)


def landing_records(staged: DataFrame, landed_names: DataFrame) -> DataFrame:
    """First valid message per landing file name, unless the name exists already, as fields and as the file's text."""
    first = first_per_key(staged.withColumnRenamed("url", "link"), "file_name")
    fresh = first.join(landed_names.select("file_name"), "file_name", "left_anti")
    rows = fresh.select(
        "file_name", "msg_offset", "title", "writer", F.col("iso_text").alias("write_date"), "category",
        "content", "link", F.to_json("keywords").alias("keywords"), F.to_json("embedding").alias("embedding"),
        F.to_date(F.substring("file_name", 1, 8), "yyyyMMdd").alias("day"))
    return rows.withColumns({"body": F.to_json(F.struct(*LANDING_COLUMNS[2:])), "modified_at": F.current_timestamp()})


def audit(quarantined: DataFrame, staged: DataFrame, inserted: DataFrame, indexed: DataFrame | None,
          landed: DataFrame) -> DataFrame:
    """(stage, outcome, rows) with rows > 0, from the committed units of one load
    (valid messages are the staged rows, invalid ones the quarantined rows)."""
    p = (staged.select(F.lit("ok").alias("outcome")).unionByName(quarantined.select(F.lit("invalid").alias("outcome")))
         .groupBy("outcome").agg(F.count(F.lit(1)).alias("rows")).withColumn("stage", F.lit("parse")))
    ins = inserted.select("msg_offset", F.lit(True).alias("_ins"))
    s = accepted(staged).join(ins, "msg_offset", "left")
    store_outcome = (F.when(F.col("_ins"), "inserted").when(F.col("accepted"), "duplicate").otherwise("rejected"))
    st = s.groupBy(store_outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("rows")) \
        .withColumn("stage", F.lit("store"))
    idx = (inserted if indexed is None else indexed).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("failed" if indexed is None else "written").alias("outcome"), "rows").withColumn("stage", F.lit("index"))
    lw = staged.join(landed.select("msg_offset", F.lit(True).alias("_land")), "msg_offset", "left")
    ld = lw.groupBy(F.when(F.col("_land"), "written").otherwise("name_taken").alias("outcome")) \
        .agg(F.count(F.lit(1)).alias("rows")).withColumn("stage", F.lit("land"))
    out = p.unionByName(st).unionByName(idx).unionByName(ld)
    return out.filter(F.col("rows") > 0).select("stage", "outcome", "rows")
