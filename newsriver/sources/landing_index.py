"""Day index of landing files: each file is decoded once, when it arrives, and kept under its day.

Landing files are dated inside their JSON text, so a question about one day would have to decode
every file ever landed. The index stores what reports need of each record, without content and
embedding, in one partition for each day. It is kept in parts. A part lists the data files that it
was made from; if one of them has gone or changed, the part no longer counts and the rest is indexed anew.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsriver.sinks import tables
from newsriver.sources.landing import decode_files

RECORD = ("file_name string, modified_at timestamp, body_sha string, title string, link string, keywords string, "
          "keyword_list array<string>, write_ts timestamp, day date")


def _add_part(spark: SparkSession, index: str, files: dict[str, str]) -> str:
    part = f"part=p{uuid.uuid4().hex}"
    records = decode_files(spark.read.parquet(*files), embedding=False).filter("write_ts is not null")
    records = records.select(*[field.split()[0] for field in RECORD.split(", ")]).hint("rebalance", "day")
    tables.commit_once(records, f"{index}/records/{part}", partition_by=["day"])
    stamps = spark.createDataFrame([(stamp,) for stamp in files.values()], "stamp string")
    tables.commit_once(stamps.coalesce(1), f"{index}/files/{part}")
    return part


def landed_records(spark: SparkSession, landing: list[str], index: str) -> DataFrame:
    """The readable, dated records of the ``landing`` folders, with the columns of ``RECORD``; repeats stay.

    Files that arrived since the last call are added to ``index`` first. A filter on ``day`` then
    reads that day's partition only.
    """
    files = {path: stamp for folder in landing for path, stamp in tables.data_files(spark, folder).items()}
    present, parts = set(files.values()), {}
    made = tables.read_units(spark, f"{index}/files", "part")
    for row in made.groupBy("part").agg(F.collect_list("stamp").alias("stamps")).collect() if made is not None else ():
        if present.issuperset(row.stamps):
            parts[f"part={row.part}"] = row.stamps
    known = {stamp for stamps in parts.values() for stamp in stamps}
    new = {path: stamp for path, stamp in files.items() if stamp not in known}
    names = [*parts, *([_add_part(spark, index, new)] if new else [])]
    folders = [f"{index}/records/{name}" for name in names if tables.has_data(spark, f"{index}/records/{name}")]
    if not folders:
        return spark.createDataFrame([], RECORD)
    rows = spark.read.schema(f"{RECORD}, part string").option("basePath", f"{index}/records").parquet(*folders)
    return rows.drop("part")

