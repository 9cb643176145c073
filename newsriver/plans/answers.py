"""Answers of paid models, stored by text, so that a text sent again is never asked about again.

The store has a folder for each step, with rows (text_sha, answer). Only answers are stored:
a text on which a model failed is asked about again by the next run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsriver.functions import text
from newsriver.operators import enrich as en
from newsriver.operators import messages as msg
from newsriver.plans.enrich import split_keyword_reply, with_flags
from newsriver.session import checkpoint_root, read_table, ship_package, warehouse
from newsriver.sinks import tables

STEPS = {"category": "string", "keywords": "array<string>", "embedding": "array<float>"}


def text_key(column: Column) -> Column:
    return F.sha2(F.coalesce(column, F.lit("")), 256)


class AnswerStore:
    def __init__(self, spark: SparkSession, wh: str):
        self.spark, self.folder = spark, f"{wh}/model_answers"

    def stored(self, step: str) -> DataFrame:
        """(text_sha, answer), one row for each text; two runs at once may both have stored one."""
        rows = tables.read_units(self.spark, f"{self.folder}/{step}", "part")
        if rows is None:
            return self.spark.createDataFrame([], f"text_sha string, answer {STEPS[step]}")
        return rows.groupBy("text_sha").agg(F.min_by("answer", "part").alias("answer"))

    def add(self, step: str, answers: DataFrame) -> None:
        """Store answers (text_sha, answer) of texts that have none yet."""
        new = answers.filter("answer is not null").join(self.stored(step), "text_sha", "left_anti")
        tables.commit_once(new.select("text_sha", "answer"), f"{self.folder}/{step}/part=p{uuid.uuid4().hex}")


class StoredEnricher:
    """Enricher that puts each distinct text to each model once, over all runs with the same warehouse."""

    def __init__(self, spark: SparkSession, wh: str, category: en.Model, keywords: en.Model, embedding: en.Model):
        ship_package(spark)
        checkpoint_root(spark)
        self.store = AnswerStore(spark, wh)
        self.models = {"category": category, "keywords": keywords, "embedding": embedding}

    def apply(self, inputs: DataFrame) -> DataFrame:
        rows = inputs.withColumn("text_sha", text_key(F.col("model_input")))
        once = rows.groupBy("text_sha").agg(F.min("msg_offset").alias("msg_offset"))
        texts = rows.select("msg_offset", "model_input").join(once, "msg_offset").select("text_sha", "model_input").checkpoint()
        for step, model in self.models.items():
            unasked = texts.join(self.store.stored(step), "text_sha", "left_anti")
            answer = en.answers(model, STEPS[step])(F.col("model_input"))
            self.store.add(step, unasked.select("text_sha", answer.alias("answer")))
            rows = rows.join(self.store.stored(step).withColumnRenamed("answer", step), "text_sha", "left")
        return with_flags(rows.withColumn("category", text.normalize_category(F.col("category"))), inputs.columns)


def reuse_model_answers(spark: SparkSession, root: str, wh: str | None = None) -> DataFrame:
    """Fill the answer store from the recorded replies, and tell for each distinct text what it saves.

    A text's answer to a step is the first reply to any message with that text. Calls after it were avoidable.
    """
    store = AnswerStore(spark, warehouse(spark, wh))
    checkpoint_root(spark)
    valid = msg.cleaned(read_table(spark, root, "news_messages")).select("msg_offset", text_key(F.col("content")).alias("text_sha")).checkpoint()
    replies = (read_table(spark, root, "model_replies").filter(F.col("step").isin("category", "keywords")).join(valid, "msg_offset")
               .select("text_sha", "step", F.struct("replied_at", "reply_id").alias("at"), "reply"))
    first = F.when(F.col("reply").isNotNull(), F.col("at"))
    answers = replies.groupBy("text_sha", "step").agg(F.min(first).alias("answered"), F.min_by("reply", first).alias("reply")).checkpoint()
    values = {"category": text.normalize_category(F.col("reply")), "keywords": split_keyword_reply(F.col("reply"))}
    for step, value in values.items():
        store.add(step, answers.filter(F.col("step") == step).select("text_sha", value.alias("answer")))
    calls = (replies.join(answers.select("text_sha", "step", "answered"), ["text_sha", "step"]).groupBy("text_sha")
             .agg(F.count("*").alias("calls"), F.count_if(F.col("at") > F.col("answered")).alias("avoidable_calls")))
    texts = valid.groupBy("text_sha").agg(F.min("msg_offset").alias("first_offset"), F.count("*").alias("messages"))
    for step in values:
        texts = texts.join(store.stored(step).withColumnRenamed("answer", step), "text_sha", "left")
    zero = F.lit(0).cast("bigint")
    return texts.join(calls, "text_sha", "left").select(
        "first_offset", "messages", "category", "keywords", F.coalesce("calls", zero).alias("calls"),
        F.coalesce("avoidable_calls", zero).alias("avoidable_calls"))
