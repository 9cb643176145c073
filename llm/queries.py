"""The operators applied to whole tables: each function takes a session and the tables' folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm import (decontaminate, html_extract, jaccard_join, license_scan, mixing, quality_model, quality_rules, substring_dedup,
                 token_records, url_reputation, whitening)
from newsriver.session import checkpoint_root, table_path


#: URL rules, as domain and beginning of the path.
BLOCKED_URLS = ["net/", "example.com/de/"]
ALLOWED_URLS = ["example.net/en/", "org/fr/"]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run, where all executors can reach it."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def token_records_of(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None, ordered: bool = True) -> DataFrame:
    """Write the documents as token records and return the index; ``tokenizer`` defaults to one in TOKENIZER_DIR."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_records.write_records(docs, new_folder(spark, "token-records"), tokenizer, ordered=ordered)


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document as stored token ids: where they start in the corpus, how many, and their checksum."""
    return token_records_of(spark, _table(spark, root, "documents"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document, by Jaccard similarity of 0.85 on four-word shingles."""
    return jaccard_join.similar_documents(_table(spark, root, "documents"), percent=85, width=4)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """A training mix in which large sources weigh less: documents repeated by their draws, in random order."""
    return mixing.mix_sources(_table(spark, root, "documents"))


def quality_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document and the verdicts of the base and the web policy."""
    judged = quality_rules.ledger(_table(spark, root, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~quality_rules.base_policy().keeps()).alias("base_failed"),
                         quality_rules.web_policy().keeps().alias("kept"), "failures")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found inside documents, one row for each document and item."""
    return decontaminate.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occurred before."""
    cut = substring_dedup.drop_repeated_bytes(_table(spark, root, "documents"), 100)
    return cut.select("doc_id", F.col("n_items").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_words(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier document has."""
    cut = substring_dedup.drop_repeated_words(_table(spark, root, "documents"), 50)
    return cut.select("doc_id", F.col("n_items").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, root, "pages")
    text = html_extract.extract_text(F.col("html"), pages)
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out to measure accuracy."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = quality_model.fit_model(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_model.quality_score(F.col("text"), model, docs))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page's URL. Outcomes are the labels of the documents whose number ends a URL's path."""
    pages, labels = _table(spark, root, "pages"), _table(spark, root, "labels")
    named = pages.select(url_reputation.url_host(F.col("url")).alias("host"),
                         F.regexp_extract(url_reputation.url_path(F.col("url")), r"/(\d{1,18})(?:\.html)?/?$", 1).try_cast("long").alias("doc_id"))
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    outcomes = named.filter("host != ''").join(labels, "doc_id").select("host", good.alias("good"))
    return url_reputation.judge_urls(pages, outcomes, BLOCKED_URLS, ALLOWED_URLS)


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licences that every document names or quotes: places of the base phrases, all labels, and how sure the best match is."""
    found = license_scan.scan_licenses(_table(spark, root, "documents"))
    starts = F.transform("base", lambda p: p["start"])
    sureness = F.coalesce(F.array_max(F.transform("detections", lambda p: p["surety"])), F.lit(0.0))
    labels = [F.transform(places, lambda p: F.struct(p["label"].alias("label"))) for places in ("base", "detections")]
    return found.select("doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(starts).cast("long").alias("first_word"),
                        F.array_max(starts).cast("long").alias("last_word"), license_scan.label_list(F.col("base")).alias("base_labels"),
                        license_scan.label_list(F.concat(*labels)).alias("labels"), sureness.alias("score"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's place along the four main axes of the corpus, one row for each axis, with the fit's figures."""
    vectors = _table(spark, root, "embeddings")
    fit = whitening.fit_whitening(vectors, components=4)
    shares = [float(v / fit.total_variance) for v in fit.variances]
    rows = whitening.whiten(vectors, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("axis", "whitened"))
    return rows.select("vec_id", (F.col("axis") + 1).cast("int").alias("component"), F.lit(fit.n).cast("long").alias("n"),
                       F.col("deviation").cast("long").alias("deviation"), "whitened",
                       F.get(F.array(*map(F.lit, shares)).cast("array<double>"), "axis").alias("explained"),
                       F.lit(float(fit.identity_error)).alias("identity_error"))
