"""Connected components of a graph, as joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``edges`` (columns ``a`` and ``b``).

    Returns ``node`` and ``label``.  Every node takes the smallest label among
    itself and its neighbours, then the label of that label, until nothing
    changes.  Hot nodes are aggregated before they are shuffled.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")))
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near")))
        nearer = stored(labels.join(near, labels["node"] == near["a"])
                        .select("node", F.col("label").alias("old"), F.least("label", "near").alias("label")))
        ends = nearer.select(F.col("node").alias("end"), F.col("label").alias("beyond"))
        jumped = stored(nearer.join(ends, nearer["label"] == ends["end"], "left")
                        .select("node", "old", F.coalesce("beyond", "label").alias("label")))
        labels = jumped.select("node", "label")
        if jumped.filter("label != old").isEmpty():
            return labels
