"""Shuffles that large tables depend on."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from quarry.plans import flight_models, taxi_models, text
from quarry.plans.flights import flights
from quarry.sources import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_texts_are_shuffled_before_they_are_split(spark):
    docs = spark.createDataFrame([(1, "a b a"), (1, "a"), (2, None)], "doc_id long, text string")
    counts = text.term_frequencies(docs)
    plan = _plan(counts)
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index("Exchange")
    assert sorted(map(tuple, counts.collect())) == [(1, "a", 3), (1, "b", 1)]


def test_class_totals_need_no_document_ids(spark):
    docs = spark.createDataFrame([(0, "a b"), (1, "a a")], "toxic int, text string")
    rows = text.naive_bayes_table(docs).withColumn("share", F.round(F.exp("log_likelihood"), 6)).collect()
    assert {(r["class"], r.term): r.share for r in rows} == {(0, "a"): 0.5, (0, "b"): 0.5, (1, "a"): 0.75, (1, "b"): 0.25}


def test_training_flights_are_dealt_out_by_id(spark, sf001):
    assert "hashpartitioning(flight_id" in _plan(flight_models.model_rows(flights(spark, sf001)))


def test_training_tasks_follow_the_number_of_flights(spark, sf001, monkeypatch):
    raw = flights(spark, sf001)
    tasks = spark.sparkContext.defaultParallelism + 3
    monkeypatch.setattr(flight_models, "FLIGHTS_PER_TASK", raw.count() / tasks)
    # More than the session's shuffle partitions and than its cores: the table alone decides.
    assert flight_models.model_rows(raw).rdd.getNumPartitions() == tasks


def test_training_tasks_hold_fewer_flights_when_there_are_more_airports(spark, monkeypatch):
    monkeypatch.setattr(flight_models, "VALUES_PER_TASK", 40, raising=False)
    columns = "flight_id long, MONTH int, DAY_OF_MONTH int, DAY_OF_WEEK int, CRS_DEP_TIME int, ARR_DEL15 double, ORIGIN string, DEST string"

    def tasks(airports: int) -> int:
        rows = [(i, 6, 1, 4, 900, 0.0, f"A{i % airports}", f"B{i % airports}") for i in range(40)]
        return flight_models.model_rows(spark.createDataFrame(rows, columns)).rdd.getNumPartitions()

    # 40 flights of 4 + 2 x airports values each; the number of airports is an estimate.
    assert tasks(2) == max(8, spark.sparkContext.defaultParallelism) and 75 <= tasks(40) <= 95


def test_the_forest_keeps_only_what_it_trains_on(spark, monkeypatch):
    monkeypatch.setattr(flight_models, "TREES", 1)
    rows = spark.createDataFrame([(i, [float(i)], float(i % 2), "train") for i in range(8)], "flight_id long, x array<double>, label double, split string")
    _, train = flight_models.train_forest(rows.withColumn("features", array_to_vector("x")))
    assert train.columns == ["features", "label"]
    train.unpersist()


def test_search_tasks_follow_the_number_of_trips(spark, sf001, monkeypatch):
    trips = read_table(spark, sf001, "taxi_trips")
    tasks = spark.sparkContext.defaultParallelism + 3
    monkeypatch.setattr(taxi_models, "TRIPS_PER_TASK", trips.count() / tasks)
    rows = taxi_models.model_rows(trips)
    assert rows.rdd.getNumPartitions() == tasks and _plan(rows).count("Exchange") == 1


def test_counting_tasks_follow_the_number_of_documents(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "a b a") for i in range(40)] + [(0, "a")], "doc_id long, text string")
    tasks = spark.sparkContext.defaultParallelism + 3
    monkeypatch.setattr(text, "DOCUMENTS_PER_TASK", 41 / tasks)
    counts = text.term_frequencies(docs)
    assert counts.rdd.getNumPartitions() == tasks
    assert sorted(map(tuple, counts.collect()))[:3] == [(0, "a", 3), (0, "b", 1), (1, "a", 2)]
