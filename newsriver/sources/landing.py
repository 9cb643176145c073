"""Landing zone reader: one row per distinct landing file, its JSON record decoded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsriver.functions import dates
from newsriver.sources.jsontext import decode_landing

SCAN_COLUMNS = ["file_name", "modified_at", "parse_ok", "title", "writer", "write_date", "category",
                "content", "link", "keywords", "embedding_width"]
_FILE_KEY = ["file_name", "modified_at", "body_sha"]


def decode_files(landing_files: DataFrame, embedding: bool = True) -> DataFrame:
    """Decode each landing file (narrow: no shuffle). Adds ``body_sha``, the record
    fields, ``write_ts`` (readable ISO date, else null) and its Seoul ``day``."""
    decoded = landing_files.select(
        "file_name", "modified_at", F.sha2(F.col("body"), 256).alias("body_sha"),
        decode_landing(F.col("body"), embedding).alias("r"))
    flat = decoded.select("file_name", "modified_at", "body_sha", "r.*")
    ts = F.when(F.col("parse_ok"), dates.parse_stored_iso(F.col("write_date")))
    return flat.withColumn("write_ts", ts).withColumn("day", dates.local_date(F.col("write_ts")))


def distinct_files(decoded: DataFrame) -> DataFrame:
    """Files identical in name, time and body count once.

    The shuffle carries the decoded fields and a SHA-256 of the body rather than
    the body (mostly embedding text, reduced to its width by the decoder).
    """
    return decoded.dropDuplicates(_FILE_KEY)


def scan_landing(landing_files: DataFrame) -> DataFrame:
    return distinct_files(decode_files(landing_files))


def keyword_occurrences(records: DataFrame, *keep: str) -> DataFrame:
    """One row per keyword occurrence (string elements of the keywords array)."""
    return records.select(*keep, F.explode("keyword_list").alias("keyword"))
