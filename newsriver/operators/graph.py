"""Graph steps: connected components over an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsriver.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node of its component.

    Min-label propagation with pointer jumping: each round a node takes the
    smallest label among itself and its neighbours, then the label of its label.
    Labels only ever name nodes of the same component, so the fixed point is the
    component minimum; jumping makes long chains converge in few rounds. Each
    round's labels are checkpointed to cut the lineage.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    und = (edges.select("src", "dst")
           .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
           .filter(F.col("src") != F.col("dst")).distinct())
    und = und.checkpoint()
    labels = und.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    changed = 1
    while changed:
        via_edges = und.join(labels.withColumnRenamed("node", "src"), "src") \
            .select(F.col("dst").alias("node"), "label")
        prop = labels.unionByName(via_edges).groupBy("node").agg(F.min("label").alias("label"))
        jumped = prop.join(prop.select(F.col("node").alias("label"), F.col("label").alias("label2")),
                           "label", "left") \
            .select("node", F.least("label", F.coalesce("label2", "label")).alias("label"))
        new = jumped.checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "old"), "node") \
            .filter(F.col("label") != F.col("old")).limit(1).count()
        labels = new
    return labels.select("node", F.col("label").alias("component"))
