"""Neighbour search against all pairs, at any scale of the vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import vectors


@pytest.mark.parametrize("scale", [1.0, 1e4])
def test_most_true_neighbours_are_found(spark, sf001, scale):
    df = vectors.vectors(spark, sf001).withColumn("v", F.transform("v", lambda x: x * scale)).select("vec_id", "v").dropDuplicates(["vec_id"])
    rows = df.collect()
    v, ids = np.array([r.v for r in rows]), np.array([r.vec_id for r in rows])
    dist = ((v[:, None] - v[None]) ** 2).sum(axis=2)
    np.fill_diagonal(dist, np.inf)
    true = {(ids[i], ids[j]) for i, row in enumerate(np.argsort(dist, axis=1)[:, :10]) for j in row}
    found = {(r.src, r.dst) for r in vectors.nearest_neighbours(df, leaf=len(ids) // 4).collect()}
    assert len(true & found) >= 0.9 * len(true)
    if scale > 1:
        clusters = vectors.graph_clusters(df).collect()
        assert len(clusters) == len(ids) and {r.cluster for r in clusters} == {0, 1}
