import pytest

from quarry.plans import services as sv
from tests.oracle import assert_same

CASES = [
    (sv.dated_file_selection, sv.DATED_FILE_SELECTION_SQL, ["request_id"]),
    (sv.prediction_log_query, sv.PREDICTION_LOG_QUERY_SQL, ["request_id"]),
    (sv.service_classification_report, sv.SERVICE_CLASSIFICATION_REPORT_SQL, ["service", "row_label"]),
    (sv.service_confusion_matrix, sv.SERVICE_CONFUSION_MATRIX_SQL, ["service", "true_class", "predicted_class"]),
    (sv.service_roc_curve, sv.SERVICE_ROC_CURVE_SQL, ["service", "threshold"]),
    (sv.service_roc_auc, sv.SERVICE_ROC_AUC_SQL, ["service"]),
    (sv.service_log_loss, sv.SERVICE_LOG_LOSS_SQL, ["service"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql, key):
    assert_same(job(spark, sf001), sql, sf001, key, rel=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql, key):
    assert_same(job(spark, odd), sql, odd, key, rel=1e-9, abs_tol=1e-12)


def test_auc_matches_brute_force(spark):
    from quarry.operators import metrics
    # made-up labels and scores with ties, for the test
    rows = [("a", 1, 0.9), ("a", 0, 0.9), ("a", 1, 0.8), ("a", 0, 0.1), ("a", 0, 0.5), ("a", 1, 0.5),
            ("b", 1, 0.3), ("b", 1, 0.2), ("c", 0, 0.4)]
    df = spark.createDataFrame(rows, "service string, y int, score double")
    got = {r.service: r for r in metrics.roc_auc(df, ["service"]).collect()}
    pos = [s for g, y, s in rows if g == "a" and y == 1]
    neg = [s for g, y, s in rows if g == "a" and y == 0]
    want = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    assert abs(got["a"].auc - want) < 1e-12
    assert got["b"].auc is None and got["c"].auc is None
