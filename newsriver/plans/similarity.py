"""Related articles by embedding (exact and approximate) and topic clusters."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsriver import vocab
from newsriver.operators import neighbours as nb
from newsriver.session import checkpoint_root, read_table


def _vectors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "news_article").select("id", "embedding")


def related_articles(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Each stored article's ``k`` most similar other articles (cosine), exactly."""
    return nb.exact(_vectors(spark, root), k)


def _kmeans(vectors: DataFrame, clusters: int, seed: int = 7):
    data = vectors.select("id", array_to_vector(F.col("embedding")).alias("features"))
    model = KMeans(k=clusters, seed=seed, distanceMeasure="cosine", maxIter=20).fit(data)
    return model, model.transform(data)


def related_articles_by_category(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Each stored article's ``k`` most similar other articles of its own category, exactly.

    Similarities are rounded to six decimals, and equal ones rank by id. Articles whose
    embedding is incomplete or all zeros take no part.
    """
    a = read_table(spark, root, "news_article").select("id", "category", "embedding")
    usable = ((F.size("embedding") == vocab.EMBEDDING_DIM) & F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    a = a.filter(usable)
    vectors = a.select(F.col("category").alias("key"), "id", F.col("embedding").alias("vec"))
    best = nb.merge_top(nb.mutual_pairs(vectors, k, digits=6), k)
    return best.join(a.select("id", "category"), "id").select("id", "category", "rank", "other_id", "similarity")


def _nearest(centers: Broadcast[np.ndarray], count: int) -> Callable[[pd.Series], pd.Series]:
    def nearest(vectors: pd.Series) -> pd.Series:
        if vectors.empty:
            return pd.Series([], dtype=object)
        order = np.argsort(-(np.stack(vectors.tolist()) @ centers.value.T), axis=1, kind="stable")
        return pd.Series(order[:, :count].astype(np.int32).tolist())

    return nearest


def approx_related_articles(spark: SparkSession, root: str, k: int = 5, probes: int = 8,
                            block: int = 1024, fit_rows: int = 256) -> DataFrame:
    """Approximate ``k`` nearest articles with an inverted-file search.

    About sqrt(N)/2 centroids are fitted by k-means on at most some ``fit_rows`` articles for
    each. Every article is stored in its nearest cluster and searched in its ``probes`` nearest
    clusters, tile by tile, with exact cosine for every candidate. An article that finds no
    candidate this way is compared with all others, so every article with another row gets a
    neighbour. The centroids sent to the workers grow with sqrt(N): 100 MB for 10**9 articles.
    """
    checkpoint_root(spark)
    v = _vectors(spark, root)
    directed = v.filter(F.exists("embedding", lambda x: x != 0))
    n = directed.count()
    if not n:
        return nb.exact(v, k, block)  # no direction to cluster by
    clusters = max(2, round(math.sqrt(n) / 2))
    model, _ = _kmeans(directed.sample(min(1.0, fit_rows * clusters / n), seed=7), clusters)
    centers = np.array(model.clusterCenters(), dtype=np.float32)
    centers = spark.sparkContext.broadcast(centers / np.linalg.norm(centers, axis=1, keepdims=True))
    near = F.pandas_udf(_nearest(centers, probes), "array<int>").asNondeterministic()  # once per article
    placed = v.withColumn("near", near("embedding")).select("id", F.col("embedding").alias("vec"), "near")
    data = placed.select(F.col("near")[0].alias("key"), "id", "vec")
    queries = placed.select(F.explode("near").alias("key"), "id", "vec")
    found = nb.merge_top(nb.tiled_pairs(queries, data, k, block), k).checkpoint()
    lonely = v.join(found.select("id").distinct(), "id", "left_anti")
    one = [F.lit(0).alias("key"), "id", F.col("embedding").alias("vec")]
    return found.unionByName(nb.merge_top(nb.tiled_pairs(lonely.select(*one), v.select(*one), k, block), k))


def article_topic_clusters(spark: SparkSession, root: str, clusters: int = 17) -> DataFrame:
    """Topic clusters of stored articles by embedding (k-means, cosine): each
    article's cluster, its cosine similarity to the cluster centre, and the
    cluster's size."""
    v = _vectors(spark, root)
    model, assigned = _kmeans(v, clusters)
    centers = model.clusterCenters()
    cen = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centers)], "cluster int, center array<double>")
    a = assigned.select("id", F.col("prediction").cast("int").alias("cluster")).join(v, "id").join(F.broadcast(cen), "cluster")
    dot = F.aggregate(F.zip_with("embedding", "center", lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)
    nv = F.sqrt(F.aggregate(F.transform("embedding", lambda x: x * x), F.lit(0.0), lambda s, x: s + x))
    nc = F.sqrt(F.aggregate(F.transform("center", lambda x: x * x), F.lit(0.0), lambda s, x: s + x))
    sized = a.select("id", "cluster", (dot / (nv * nc)).cast("double").alias("similarity"))
    size = sized.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return sized.join(size, "cluster").select("id", "cluster", "similarity", "cluster_size")
