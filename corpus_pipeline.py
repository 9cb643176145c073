"""Training-data pipeline: from raw documents to shuffled, tokenised records.

Each stage takes the session, the documents that the stage before it kept, and the folder of
the input tables. ``run`` stores every stage's result as Parquet and reads it again, so a lost
executor costs one stage at most. All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm import decontaminate, jaccard_join, mixing, quality_rules
from llm.queries import new_folder, token_records_of
from newsriver.session import table_path


def keep_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a rule of the web policy rejects."""
    return quality_rules.filter_documents(docs, quality_rules.web_policy())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of every class of near duplicates (five-word shingles, similarity 0.8)."""
    classes = jaccard_join.similar_documents(docs, percent=80, width=5)
    return docs.join(classes.filter("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(table_path(root, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents so that large sources weigh less, in a global random order."""
    return mixing.mix_sources(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Store the mix as token records, in its random order, and return their index."""
    return token_records_of(spark, docs, ordered=False)


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
    ("token records", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the index of the token records."""
    docs = spark.read.parquet(table_path(root, "documents"))
    folder = new_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
