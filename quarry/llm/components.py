"""Connected components of a link table by repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, label): every node of ``links(a, b)`` with the smallest node it can reach.

    Each round takes the smallest label among a node's neighbours and then follows that label's own
    label, so long chains shorten by half each time. The label table is checkpointed every round;
    only the number of changed labels reaches the driver. An empty link table gives an empty result.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")))
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), F.col("label").alias("theirs")), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("theirs").alias("theirs")))
        lowest = labels.join(near, "node").select("node", F.col("label").alias("before"),
                                                  F.least("label", "theirs").alias("via"))
        onward = labels.select(F.col("node").alias("via"), F.col("label").alias("next"))
        moved = materialize(lowest.join(onward, "via").select("node", "before", F.least("via", "next").alias("label")))
        changed = moved.filter("label <> before").limit(1).count()
        labels = moved.select("node", "label")
        if not changed:
            return labels
