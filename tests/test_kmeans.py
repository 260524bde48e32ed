"""Fixed points of k-means for several k at once."""

import numpy as np

from quarry.plans import vectors


def test_one_pass_a_step_settles_every_k(spark):
    rng = np.random.default_rng(4)
    v = np.vstack([rng.normal(size=(60, 3)), np.repeat([[0.5, 0.5, 0.5], [-0.5, -0.5, -0.5]], 20, axis=0)])
    df = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, v array<double>").repartition(3)
    found = vectors.fixed_points(df, {k: v[:k].tolist() for k in (1, 2, 5)} | {3: [[9.0] * 3, [0.0] * 3]})
    assert {k: len(c) for k, c in found.items()} == {1: 1, 2: 2, 3: 3, 5: 5}
    for centres in map(np.array, found.values()):
        near = ((v[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        assert np.allclose([v[near == j].mean(axis=0) for j in range(len(centres))], centres, rtol=1e-6, atol=1e-9)
