import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import diabetes_models as dmod
from quarry.plans import flight_models as fm
from quarry.plans import vectors
from quarry.session import published
from tests.oracle import assert_same, duck_over


def _metrics(df):
    return {r.metric: r.value for r in df.collect()}


def test_diabetes_training_counts_and_quality(spark, sf001):
    m = _metrics(dmod.diabetes_model_training(spark, sf001))
    con = duck_over(sf001)
    feats = " AND ".join(f"{f} IS NOT NULL" for f in dmod.FEATURES)
    u = "CAST(('0x' || substr(md5('0:' || CAST(visit_id AS VARCHAR)), 1, 8))::BIGINT AS DOUBLE) / 4294967296"
    n_test = con.execute(f"SELECT count(*) FROM patient_visits WHERE Diabetic IS NOT NULL AND {feats} AND {u} < 0.3").fetchone()[0]
    n_all = con.execute(f"SELECT count(*) FROM patient_visits WHERE Diabetic IS NOT NULL AND {feats}").fetchone()[0]
    assert m["n_test"] == n_test and m["n_train"] == n_all - n_test
    assert m["auc"] >= 0.75 and 0 <= m["accuracy"] <= 1


def test_regularisation_search_marks_one_best(spark, sf001):
    rows = dmod.hyperparameter_search(spark, sf001).collect()
    assert sorted(r.reg_rate for r in rows) == sorted(dmod.REG_GRID)
    best = [r for r in rows if r.is_best]
    assert len(best) == 1 and best[0].auc == max(r.auc for r in rows)


def test_explanation_adds_up_to_log_odds(spark, sf001):
    model, train, test, _ = dmod.train(spark, sf001)
    means_row = train.agg(*[F.avg(f).alias(f) for f in dmod.FEATURES]).first()
    means = {f: float(means_row[f]) for f in dmod.FEATURES}
    contrib = dmod.visit_contributions(model, test, means).groupBy("visit_id").agg(F.sum("contribution").alias("c"))
    base = dmod.base_value(model, means)
    scored = model.transform(test).select("visit_id", F.col("rawPrediction"))
    from pyspark.ml.functions import vector_to_array
    j = scored.withColumn("logit", vector_to_array("rawPrediction")[1]).join(contrib, "visit_id").collect()
    assert all(abs(base + r.c - r.logit) < 1e-8 for r in j)
    ranks = sorted((r.importance_rank, r.mean_abs_contribution) for r in dmod.model_explanation(spark, sf001).collect())
    assert [r for r, _ in ranks] == list(range(1, 9))
    assert all(a >= b for (_, a), (_, b) in zip(ranks, ranks[1:]))


def test_payload_rules(spark):
    # made-up request payloads for the test, including broken ones
    rows = [(1, "f1", " 1,2,3,4,5,6.5,0.1,30\r\n"), (2, "f2", ""), (3, "f3", "1,2,3,4,5,6,7"),
            (4, "f4", "NaN,2,3,4,5,6,7,8"), (5, "f5", "1,2,n/a,4,5,6,7,8"), (6, "f6", "1,2,3,4,5,6,7,1e2"),
            (7, "f7", "1,2,3,4,5,6,7,inf"), (8, "f8", None)]
    df = spark.createDataFrame(rows, "request_id long, file_name string, payload string")
    got = {r.request_id: r.reason for r in dmod.parse_payloads(df).collect()}
    assert got == {1: None, 2: "empty payload", 3: "wrong field count", 4: "not a number", 5: "not a number",
                   6: None, 7: "not a number", 8: "empty payload"}


def test_reject_threshold_fails_without_writing(spark, sf001):
    # made-up payloads for the test: five bad files and one good one
    rows = [(i, f"f{i}", "x") for i in range(5)] + [(9, "ok", "1,2,3,4,5,6,7,8")]
    df = spark.createDataFrame(rows, "request_id long, file_name string, payload string")
    model = dmod.scoring_model(spark, sf001)
    with pytest.raises(dmod.TooManyRejects):
        dmod.run_batch_scoring(model, df.withColumn("file_name", F.lit("never stored")))
    stored = dmod.run_batch_scoring(model, df.filter("request_id = 9"))
    assert stored.count() == 1 and published(spark, "scored_requests").filter("file_name = 'never stored'").count() == 0


def test_early_stop_rule():
    assert fm.early_stop([5, 4, 3, 3.5, 3.1, 3.2, 3.3, 3.4, 1.0]) == (3, 8)
    assert fm.early_stop([3, 2, 1]) == (3, 3)
    assert fm.early_stop([1, 1, 1, 1, 1, 1]) == (1, 6)


def test_flight_importances(spark, sf001):
    rows = fm.flight_delay_feature_importance(spark, sf001).collect()
    assert all(r.importance >= 0 for r in rows) and abs(sum(r.importance for r in rows) - 1) < 1e-9
    con = duck_over(sf001)
    n_origin = con.execute("SELECT count(DISTINCT ORIGIN) FROM flights").fetchone()[0]
    n_dest = con.execute("SELECT count(DISTINCT DEST) FROM flights").fetchone()[0]
    assert len(rows) == 4 + n_origin + n_dest
    assert sorted(r.importance_rank for r in rows) == list(range(1, len(rows) + 1))


def test_learning_curve_shape(spark, sf001):
    rows = sorted(fm.flight_delay_learning_curve(spark, sf001).collect())
    assert [r.iteration for r in rows] == list(range(1, len(rows) + 1))
    assert sum(r.is_best for r in rows) == 1


def test_label_clusters_match_sql(spark, sf001):
    assert_same(vectors.embedding_label_clusters(spark, sf001), vectors.EMBEDDING_LABEL_CLUSTERS_SQL, sf001, ["label"])


def test_kmeans_sweep_is_a_fixed_point(spark, sf001):
    v = np.array([r.v for r in vectors.vectors(spark, sf001).orderBy("vec_id").collect()])
    out = vectors.vector_kmeans_sweep(spark, sf001).collect()
    for k in range(2, 10):
        rows = sorted((r for r in out if r.k == k), key=lambda r: r.cluster)
        assert [r.cluster for r in rows] == list(range(k)) and all(r.size > 0 for r in rows)
        centres = np.array([r.centre for r in rows])
        d = ((v[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
        assign = d.argmin(1)
        for j in range(k):
            assert np.allclose(v[assign == j].mean(0), centres[j], rtol=1e-6, atol=1e-9)
            assert (assign == j).sum() == rows[j].size


def test_kmeans_fills_clusters_that_become_empty(spark):
    points = [[float(x)] for x in (0, 1, 2, 10, 11, 30)]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(points)], "vec_id long, v array<double>")
    centres, assigned = vectors.lloyd(df, [[1.0], [12.0], [900.0]])
    members = {}
    for r in assigned.collect():
        members.setdefault(r.cluster, []).append(r.v[0])
    assert sorted(map(sorted, members.values())) == [[0, 1, 2], [10, 11], [30]]
    assert all(np.isclose(centres[c][0], np.mean(m)) for c, m in members.items())
    same = spark.createDataFrame([(i, [0.1]) for i in range(3)], "vec_id long, v array<double>")
    assert len(vectors.lloyd(same, [[0.1], [5.0]])[0]) == 1


def test_pca_codes_match_numpy(spark, sf001):
    vec = vectors.vectors(spark, sf001).orderBy("vec_id").collect()
    x = np.array([r.v for r in vec])
    lo, hi = x.min(0), x.max(0)
    s = np.where(hi > lo, (x - lo) / np.where(hi > lo, hi - lo, 1), 0.0)
    c = s - s.mean(0)
    w, u = np.linalg.eigh(np.cov(c, rowvar=False))
    comps = u[:, np.argsort(w)[::-1][:2]]
    for j in range(2):
        if comps[np.argmax(np.abs(comps[:, j])), j] < 0:
            comps[:, j] *= -1
    codes = c @ comps
    got = {r.vec_id: r for r in vectors.vector_pca_codes(spark, sf001).collect()}
    for i, r in enumerate(vec):
        assert np.allclose(got[r.vec_id].code, codes[i], atol=1e-6)
        assert math.isclose(got[r.vec_id].recon_error, float(((c[i] - codes[i] @ comps.T) ** 2).sum()), rel_tol=1e-6, abs_tol=1e-9)


def test_graph_clusters_on_odd_rows(spark, odd):
    out = vectors.neighbour_graph_clusters(spark, odd)
    n = vectors.vectors(spark, odd).count()
    assert out.count() == n and out.select("vec_id").distinct().count() == n
    assert {r.cluster for r in out.collect()} <= {0, 1, None}
