"""Enrichment: model input truncation, keywords, category and embedding.

Hosted language and embedding models are replaced by Spark-native models
fitted on the store: TF-IDF keywords, a multinomial naive Bayes category
classifier trained on editor labels, and L2-normalised hashed TF-IDF vectors as
embeddings. Fitted state (IDF table, pipeline models) is computed in batch and
applied frozen, so micro-batch boundaries do not change results.
"""

from __future__ import annotations

import base64
import logging
import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path
from typing import Any

import pandas as pd
import tiktoken
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, Normalizer, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsriver import vocab
from newsriver.functions import text
from newsriver.operators.ranking import top_k

LOG = logging.getLogger(__name__)
TOKEN_PATTERN = r"[^\p{L}\p{N}]+"

# ---------------------------------------------------------------- truncation

#: How the vocabulary's text is split before byte pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TRUNCATED = "tokens int, truncated boolean, model_input string"


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line.strip())
    return tiktoken.Encoding("news", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def truncate_text(s: str | None, limit: int, encoding: tiktoken.Encoding) -> tuple[int, bool, str]:
    if not s:
        return 0, False, ""
    toks = encoding.encode_ordinary(s)
    return len(toks), len(toks) > limit, encoding.decode(toks[:limit]) if len(toks) > limit else s


def truncate(content: Column, vocabulary: str | None = None) -> Column:
    """Struct(tokens, truncated, model_input): content cut to the first 5,000 BPE
    tokens (special-token strings are ordinary text); empty content gives "".

    ``vocabulary`` is a rank file on the submitting machine, by default the multilingual
    one in TOKENIZER_DIR. All workers get the same one.
    """
    path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    ranks = SparkSession.active().sparkContext.broadcast(path.read_bytes())

    def cut(batch: pd.Series) -> pd.DataFrame:
        rows = [truncate_text(v, vocab.MODEL_INPUT_TOKENS, _encoding(ranks.value)) for v in batch]
        return pd.DataFrame(rows, columns=["tokens", "truncated", "model_input"])

    return F.pandas_udf(cut, TRUNCATED).asNondeterministic()(content)  # one pass, however many fields are used


# ---------------------------------------------------------------- models of one's own

#: Takes a list of texts and returns as many answers.
Model = Callable[[list[str]], list[Any]]


def answers(model: Model, kind: str) -> Callable[[Column], Column]:
    """The model's answers as a column of type ``kind``; a text on which it fails gets null.

    Texts are sent in batches. If a batch fails, its texts are sent one by one.
    """
    def ask(texts: list[str]) -> list[Any]:
        found = list(model(texts))
        if len(found) != len(texts):
            raise ValueError(f"{len(found)} answers to {len(texts)} texts")
        return found

    def one(value: str) -> Any:
        try:
            return ask([value])[0]
        except Exception:
            LOG.exception("the model failed on a text of %d characters", len(value))
            return None

    def column(batch: pd.Series) -> pd.Series:
        texts = batch.fillna("").tolist()
        try:
            found = ask(texts)
        except Exception:
            found = [one(value) for value in texts]
        return pd.Series(found, dtype=object)

    return F.pandas_udf(column, kind).asNondeterministic()


# ---------------------------------------------------------------- keywords

#: Tokens in more than this share of the documents are broadcast. A document of average length
#: holds a few hundred distinct tokens, so they are at most a few hundred thousand.
FREQUENT = 0.001

def idf_table(docs: DataFrame, text_col: str) -> DataFrame:
    """(token, frequent, idf) fitted on a document table: ln((N + 1) / (df + 1)) + 1."""
    n = docs.count()
    t = docs.select(F.explode(F.array_distinct(text.tokens(F.col(text_col)))).alias("token"))
    df = t.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    return df.select("token", (F.col("df") > FREQUENT * n).alias("frequent"), (F.log(F.lit(float(n + 1)) / (F.col("df") + 1)) + 1).alias("idf"))


def tfidf_keywords(docs: DataFrame, key: str, text_col: str, idf: DataFrame, k: int = 5) -> DataFrame:
    """(key, keywords): the ``k`` highest tf x idf tokens of each text, most
    important first (ties by token); tokens unseen when fitting get the largest
    idf. Texts without tokens get []."""
    max_idf = idf.agg(F.max("idf").alias("m"))
    t = docs.select(key, F.explode(text.tokens(F.col(text_col))).alias("token"))
    tf = t.groupBy(key, "token").agg(F.count(F.lit(1)).alias("tf"))
    frequent = F.broadcast(idf.filter("frequent").select("token", "idf"))
    rare = tf.join(frequent, "token", "left_anti").join(idf.filter("not frequent").select("token", "idf"), "token", "left")
    weighted = tf.join(frequent, "token").unionByName(rare)  # no task gets all rows of a frequent token
    scored = (weighted.crossJoin(F.broadcast(max_idf))
              .withColumn("score", F.col("tf") * F.coalesce(F.col("idf"), F.col("m") + 1)))
    best = top_k(scored, k, [F.col("score").desc(), F.col("token").asc()], partition_by=[key])
    lists = best.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("rank", "token"))).alias("ranked"))
    lists = lists.select(key, F.transform("ranked", lambda r: r["token"]).alias("keywords"))
    return docs.select(key).join(lists, key, "left").select(
        key, F.coalesce("keywords", F.array().cast("array<string>")).alias("keywords"))


# ---------------------------------------------------------------- category

def classifier_terms(text_col: Column) -> Column:
    """Word tokens plus the character bigrams inside each token. Korean particles
    attach to nouns ("골프를", "골프에"); bigrams let such forms share evidence."""
    toks = text.tokens(F.coalesce(text_col, F.lit("")))
    grams = F.flatten(F.transform(toks, lambda t: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(t) - 1, F.lit(1))), lambda i: F.concat(F.lit("#"), F.substring(t, i, 2)))))
    return F.concat(toks, grams)


def fit_classifier(training: DataFrame, text_col: str = "content", label_col: str = "gold") -> PipelineModel:
    """Multinomial naive Bayes over hashed term counts, labels as category text."""
    tf = HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=1 << 16)
    idx = StringIndexer(inputCol=label_col, outputCol="_label", handleInvalid="skip")
    nb = NaiveBayes(featuresCol="_tf", labelCol="_label", predictionCol="_pred",
                    probabilityCol="_prob", rawPredictionCol="_raw", smoothing=0.5)
    data = training.withColumn("_terms", classifier_terms(F.col(text_col)))
    model = Pipeline(stages=[tf, idx, nb]).fit(data)
    back = IndexToString(inputCol="_pred", outputCol="_category", labels=model.stages[1].labels)
    return PipelineModel(stages=[*model.stages, back])


def classify(model: PipelineModel, df: DataFrame, text_col: str = "content",
             out_col: str = "category") -> DataFrame:
    """Adds ``out_col``: one of the categories, else the unclassified value."""
    tf, _indexer, nb, back = model.stages
    out = PipelineModel(stages=[tf, nb, back]).transform(df.withColumn("_terms", classifier_terms(F.col(text_col))))
    cat = (F.when(F.col("_category").isin(*vocab.CATEGORIES), F.col("_category"))
           .otherwise(F.lit(vocab.UNCLASSIFIED)))
    return out.select(*[c for c in df.columns if c != out_col], cat.alias(out_col))


# ---------------------------------------------------------------- embedding

def fit_embedder(docs: DataFrame, text_col: str, dim: int = vocab.EMBEDDING_DIM) -> PipelineModel:
    """Hashed token counts into ``dim`` buckets, IDF-weighted, L2-normalised."""
    tok = RegexTokenizer(inputCol=text_col, outputCol="_etokens", pattern=TOKEN_PATTERN, minTokenLength=2)
    tf = HashingTF(inputCol="_etokens", outputCol="_etf", numFeatures=dim)
    idf = IDF(inputCol="_etf", outputCol="_eidf")
    norm = Normalizer(inputCol="_eidf", outputCol="_evec", p=2.0)
    return Pipeline(stages=[tok, tf, idf, norm]).fit(docs.select(F.coalesce(F.col(text_col), F.lit("")).alias(text_col)))


def embed(model: PipelineModel, df: DataFrame, text_col: str, out_col: str = "embedding",
          dim: int = vocab.EMBEDDING_DIM) -> DataFrame:
    """Adds ``out_col`` ARRAY<FLOAT> of norm 1; a text with no weighted token gets
    the first unit vector so every output is a valid unit vector."""
    tok = model.stages[0]
    stages = [RegexTokenizer(inputCol="_etext", outputCol=tok.getOutputCol(), pattern=tok.getPattern(),
                             minTokenLength=tok.getMinTokenLength())] + model.stages[1:]
    out = PipelineModel(stages=stages).transform(df.withColumn("_etext", F.coalesce(F.col(text_col), F.lit(""))))
    arr = vector_to_array(F.col("_evec"), "float32")
    first_unit = F.concat(F.array(F.lit(1.0).cast("float")), F.array_repeat(F.lit(0.0).cast("float"), dim - 1))
    has_weight = F.exists(arr, lambda x: x != 0)
    vec = F.when(has_weight, arr).otherwise(first_unit)
    return out.select(*df.columns, vec.alias(out_col))
