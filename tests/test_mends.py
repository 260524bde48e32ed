"""Edge cases of jobs on short series, odd numbers and late requests."""

import datetime as dt
import os

import pytest

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from quarry.operators import frames
from quarry.plans import forecast, loan_models, registry
from quarry.plans.diabetes_models import parse_payloads
from quarry.sources import read_table
from quarry.streaming.jobs import OUTBOX_SCHEMA, drift_stream, read_sink, run_queue_stream


def test_infinite_numbers_are_rejected(spark):
    rows = [(1, "1,2,3,4,5,6,7,8"), (2, "1,2,3,4,5,6,7,1e999")]
    reasons = {r.request_id: r.reason for r in parse_payloads(spark.createDataFrame(rows, "request_id long, payload string")).collect()}
    assert reasons == {1: None, 2: "not a number"}


def test_short_series_continue_at_their_last_value(spark):
    day = dt.date(2023, 1, 1)
    rows = [("long", day + dt.timedelta(days=i), float(i % 7)) for i in range(40)] + [("short", day, 3.0), ("short", day + dt.timedelta(days=1), 5.0)]
    out = forecast.recursive_forecast_of(spark.createDataFrame(rows, "series_id string, ds date, y double")).collect()
    assert len([r for r in out if r.series_id == "long"]) == 28
    short = sorted((r.ds, r.yhat) for r in out if r.series_id == "short")
    assert len(short) == 28 and short[0] == (day + dt.timedelta(days=2), 5.0)


@pytest.mark.parametrize("parts", [4])
def test_late_requests_are_judged_and_not_lost(spark, sf0001, scratch_dir, parts):
    table = read_table(spark, sf0001, "queue_requests")
    rows = table.collect()
    size = -(-len(rows) // parts)
    for i in range(parts):
        spark.createDataFrame(rows[i * size:(i + 1) * size], table.schema).coalesce(1).write.parquet(f"{scratch_dir}/part{i}")
        file = next(f for f in os.listdir(f"{scratch_dir}/part{i}") if f.endswith(".parquet"))
        os.makedirs(f"{scratch_dir}/in", exist_ok=True)
        os.link(f"{scratch_dir}/part{i}/{file}", f"{scratch_dir}/in/queue_requests{i}.parquet")
    os.symlink(f"{sf0001}/queue_requests.parquet", f"{scratch_dir}/in/queue_requests.parquet")
    run_queue_stream(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/check", max_files=1)
    out = read_sink(spark, f"{scratch_dir}/out", OUTBOX_SCHEMA).collect()
    assert out and len({r.request_id for r in out}) == len(out)


def test_loan_model_scores_open_applications(spark, sf001):
    values = {r["metric"]: r["value"] for r in loan_models.loan_default_classifier(spark, sf001).collect()}
    assert values["auc"] > 0.58
    path = registry.latest_model_path(spark, loan_models.MODEL_NAME)
    loans = read_table(spark, sf001, "loans").limit(50)
    # Applications made up for the test: no outcome yet, one field missing, one level never seen.
    applications = loans.withColumns({"loan_status": F.lit(None).cast("string"), "revol_util": F.lit(None).cast("double"),
                                      "purpose": F.lit("a new purpose"), "mort_acc": F.lit(None).cast("double")})
    scored = loan_models.score_applications(path, applications).select("p_repaid", "purpose_vec").collect()
    assert len(scored) == 50 and all(0 < r.p_repaid < 1 for r in scored)
    levels = next(s for s in PipelineModel.load(path).stages[0].stages if hasattr(s, "labelsArray")).labelsArray
    assert scored[0].purpose_vec.numNonzeros() == 0
    assert len(scored[0].purpose_vec) in {len(found) - 1 for found in levels}


def test_ties_go_to_the_smallest_text_key(spark):
    rows = spark.createDataFrame([("a", "y", 2), ("a", "x", 2), ("a", "w", None), ("b", "z", None)], "g string, k string, v int")
    for largest in (True, False):
        found = frames.arg_extreme(rows, "v", ["k"], "k", ["g"], largest).collect()
        assert sorted(map(tuple, found)) == [("a", "x"), ("b", "z")]
    assert [r.k for r in frames.arg_extreme(rows, "v", ["k"], "k").collect()] == ["x"]


def test_quartiles_of_the_group_without_a_key(spark):
    rows = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 5.0)], "g string, v double")
    out = frames.describe(rows, ["v"], ["g"])
    assert {r.g: r.p50 for r in out.collect()} == {None: 2.0, "a": 5.0}
