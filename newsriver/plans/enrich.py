"""Enrichment queries: model input, keywords, categories, embeddings, labels."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsriver import vocab
from newsriver.functions import text
from newsriver.operators import enrich as en
from newsriver.operators import labels as lb
from newsriver.operators import messages as msg
from newsriver.session import checkpoint_root, read_table, ship_package, warehouse
from newsriver.sinks import tables

CATEGORY_VALUES = [*vocab.CATEGORIES, vocab.UNCLASSIFIED]


def model_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages with their model input (content cut to 5,000 tokens)."""
    c = msg.cleaned(read_table(spark, root, "news_messages"))
    return c.withColumn("_t", en.truncate(F.col("content"))).select(
        "*", F.col("_t.tokens").alias("tokens"), F.col("_t.truncated").alias("truncated"),
        F.col("_t.model_input").alias("model_input")).drop("_t")


def truncate_model_input(spark: SparkSession, root: str) -> DataFrame:
    """Each valid message's body cut to the model input limit."""
    return model_inputs(spark, root).select("msg_offset", "tokens", "truncated", "model_input")


def split_keyword_reply(reply):
    """A model's comma-separated keyword reply as the stored list: the whole reply
    is stripped, then split on ','; items keep their spaces and empty items stay."""
    return F.split(text.ustrip(reply), ",", -1)


def split_keyword_replies(spark: SparkSession, root: str) -> DataFrame:
    """Every recorded keyword reply of the language model, split into the stored list; a failed call has none."""
    r = read_table(spark, root, "model_replies").filter("step = 'keywords'")
    return r.select("reply_id", "msg_offset", "reply", split_keyword_reply(F.col("reply")).alias("keywords"))


def recorded_answers(spark: SparkSession, root: str) -> DataFrame:
    """(msg_offset, category, keywords) from the language model's recorded replies; the first reply that came counts."""
    asked = read_table(spark, root, "model_replies").filter("reply is not null")
    first = [F.min_by("reply", F.when(F.col("step") == step, F.struct("replied_at", "reply_id"))).alias(step) for step in ("category", "keywords")]
    answers = asked.filter(F.col("step").isin("category", "keywords")).groupBy("msg_offset").agg(*first)
    return answers.select("msg_offset", text.normalize_category(F.col("category")).alias("category"),
                          split_keyword_reply(F.col("keywords")).alias("keywords"))


def enrich_from_replies(spark: SparkSession, root: str) -> DataFrame:
    """Category and keywords of each valid message from the recorded replies.

    A step without a reply failed, which sets only its own flag.
    """
    valid = msg.parse(read_table(spark, root, "news_messages")).filter("parse_ok").select("msg_offset")
    return valid.join(recorded_answers(spark, root), "msg_offset", "left").select(
        "msg_offset", F.coalesce("category", F.lit(vocab.UNCLASSIFIED)).alias("category"),
        F.coalesce("keywords", F.array().cast("array<string>")).alias("keywords"),
        F.col("category").isNull().alias("category_failed"), F.col("keywords").isNull().alias("keywords_failed"))


def gold_labels(spark: SparkSession, root: str) -> DataFrame:
    return lb.gold(read_table(spark, root, "category_labels"))


def normalize_category_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each editor label mapped onto the fixed category list."""
    return lb.normalized(read_table(spark, root, "category_labels")).select("label_id", "url", "category")


def category_label_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of stored categories against editors' gold labels."""
    pairs = read_table(spark, root, "news_article").select("url", F.col("category").alias("predicted")) \
        .join(gold_labels(spark, root), "url")
    support = pairs.groupBy(F.col("gold").alias("category")).agg(F.count(F.lit(1)).alias("support"))
    predicted = pairs.groupBy(F.col("predicted").alias("category")).agg(F.count(F.lit(1)).alias("predicted"))
    correct = pairs.filter(F.col("gold") == F.col("predicted")).groupBy(F.col("gold").alias("category")) \
        .agg(F.count(F.lit(1)).alias("correct"))
    cats = spark.createDataFrame([(c,) for c in CATEGORY_VALUES], "category string")
    j = cats.join(support, "category", "left").join(predicted, "category", "left").join(correct, "category", "left")
    j = j.select("category", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("support", "predicted", "correct")])
    return j.select("*",
                    F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).cast("double").alias("precision"),
                    F.when(F.col("support") > 0, F.col("correct") / F.col("support")).cast("double").alias("recall"))


def fitted_classifier(spark: SparkSession, root: str, wh: str | None = None) -> PipelineModel:
    """The category classifier, fitted on labelled store rows (held-out links excluded).

    It is saved in the warehouse, and a warehouse that has one already keeps using it.
    """
    path = f"{warehouse(spark, wh)}/models/category"
    if wh and tables.committed(spark, f"{path}/metadata"):
        return PipelineModel.load(path)
    training = (read_table(spark, root, "news_article").select("url", "content")
                .join(gold_labels(spark, root), "url")
                .filter(~lb.held_out(F.col("url"))))
    model = en.fit_classifier(training)
    model.write().overwrite().save(path)
    return model


def classify_category(spark: SparkSession, root: str) -> DataFrame:
    """A category for every stored article from the label-trained classifier."""
    model = fitted_classifier(spark, root)
    return en.classify(model, read_table(spark, root, "news_article").select("id", "content")) \
        .select("id", "category")


def fitted_embedder(spark: SparkSession, root: str) -> PipelineModel:
    return en.fit_embedder(read_table(spark, root, "news_article"), "content")


def embed_articles(spark: SparkSession, root: str) -> DataFrame:
    """A 1536-wide unit vector for each stored article's model input."""
    a = read_table(spark, root, "news_article").select("id", "content")
    a = a.withColumn("model_input", en.truncate(F.col("content"))["model_input"])
    return en.embed(fitted_embedder(spark, root), a, "model_input").select("id", "embedding")


def store_idf(spark: SparkSession, root: str) -> DataFrame:
    return en.idf_table(read_table(spark, root, "news_article"), "content")


def extract_keywords(spark: SparkSession, root: str) -> DataFrame:
    """About five key terms per valid message, by TF-IDF against the store."""
    m = model_inputs(spark, root).select("msg_offset", "model_input")
    return en.tfidf_keywords(m, "msg_offset", "model_input", store_idf(spark, root))


def with_flags(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Fallbacks and failure flags for the three results; an embedding must be whole and finite."""
    whole = (F.size("embedding") == vocab.EMBEDDING_DIM) & F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = rows.withColumn("embedding", F.when(whole, F.col("embedding")))
    return rows.select(
        *columns, F.coalesce("category", F.lit(vocab.UNCLASSIFIED)).alias("category"),
        F.coalesce("keywords", F.array().cast("array<string>")).alias("keywords"),
        F.coalesce("embedding", F.array().cast("array<float>")).alias("embedding"),
        F.col("category").isNull().alias("category_failed"), F.col("keywords").isNull().alias("keywords_failed"),
        F.col("embedding").isNull().alias("embedding_failed"))


class Enricher:
    """Category, keywords and embedding of messages.

    By default models are fitted once on the store and then applied frozen (batch boundaries do
    not change results). Each step can be replaced by a model of one's own: a function that takes
    a list of texts and returns as many answers. It runs on the executors.
    """

    def __init__(self, spark: SparkSession, root: str, wh: str | None = None, category: en.Model | None = None,
                 keywords: en.Model | None = None, embedding: en.Model | None = None):
        ship_package(spark)
        self.category, self.keywords, self.embedding = category, keywords, embedding
        self.classifier = None if category else fitted_classifier(spark, root, wh)
        self.idf = None if keywords else store_idf(spark, root).cache()
        self.embedder = None if embedding else fitted_embedder(spark, root)

    def apply(self, inputs: DataFrame) -> DataFrame:
        """Add the three results and their flags to rows with ``msg_offset`` and ``model_input``.

        Each step falls back on its own: a failed category is the unclassified value, failed
        keywords and embedding are empty lists, and each failure sets only its own flag.
        """
        text_in = F.col("model_input")
        if self.category:
            rows = inputs.withColumn("category", text.normalize_category(en.answers(self.category, "string")(text_in)))
        else:
            rows = en.classify(self.classifier, inputs, "model_input")
        if self.embedding:
            rows = rows.withColumn("embedding", en.answers(self.embedding, "array<float>")(text_in))
        else:
            rows = en.embed(self.embedder, rows, "model_input")
        if self.keywords:
            rows = rows.withColumn("keywords", en.answers(self.keywords, "array<string>")(text_in))
        else:
            rows = rows.join(en.tfidf_keywords(inputs, "msg_offset", "model_input", self.idf), "msg_offset", "left")
        return with_flags(rows, inputs.columns)


class ReplayedEnricher:
    """Enricher that takes category and keywords from recorded replies, by message, and only embeds anew."""

    def __init__(self, spark: SparkSession, root: str, embedding: en.Model | None = None):
        ship_package(spark)
        self.answers, self.embedding = recorded_answers(spark, root), embedding
        self.embedder = None if embedding else en.fit_embedder(msg.cleaned(read_table(spark, root, "news_messages")), "content")

    def apply(self, inputs: DataFrame) -> DataFrame:
        rows = inputs.join(self.answers, "msg_offset", "left")
        if self.embedding:
            rows = rows.withColumn("embedding", en.answers(self.embedding, "array<float>")(F.col("model_input")))
        else:
            rows = en.embed(self.embedder, rows, "model_input")
        return with_flags(rows, inputs.columns)


def enrich_articles(spark: SparkSession, root: str) -> DataFrame:
    """Category, keywords and embedding for each valid message."""
    checkpoint_root(spark)
    inputs = model_inputs(spark, root).select("msg_offset", "model_input").checkpoint()  # decoded once for all steps
    return Enricher(spark, root).apply(inputs).drop("model_input")
