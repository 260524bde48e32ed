import datetime as dt
import gzip
import math
import os
import struct

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.functions import scalars
from quarry.operators import frames, models, scoring, series, text, udfs
from quarry.sources import files


@pytest.fixture(scope="module")
def people(spark):
    # made-up rows for the test, with nulls, NaN and ties
    rows = [(1, "ann", 30, 10.0, "x"), (2, "bob", None, float("nan"), "y"), (3, None, 25, 7.5, "x"),
            (4, "dee", 30, None, None), (5, "eve", 41, 7.5, "y")]
    return spark.createDataFrame(rows, "id long, name string, age int, score double, grp string")


def test_projection_and_filters(people):
    out = frames.project(people, keep=["id", "age"], rename={"age": "years"})
    assert out.columns == ["id", "years"]
    assert [r.id for r in frames.filter_rows(people, "age > 26").orderBy("id").collect()] == [1, 4, 5]
    rng = frames.filter_ranges(people, {"age": (25, 30, False, True)})
    assert sorted(r.id for r in rng.collect()) == [1, 4]
    assert frames.select_by_type(people, "numeric").columns == ["id", "age", "score"]
    assert sorted(r.id for r in frames.rows_with_missing(people).collect()) == [2, 3, 4]


def test_lookup_semi_and_calendar(spark, people):
    dim = spark.createDataFrame([("x", "ex"), ("y", "why")], "grp string, label string")
    out = {r.id: r.label for r in frames.lookup_join(people, dim, "grp", {"label": "none"}).collect()}
    assert out[4] == "none" and out[1] == "ex"
    known = spark.createDataFrame([(1,), (5,)], "id long")
    assert sorted(r.id for r in frames.match_known(people, known, "id", keep=False).collect()) == [2, 3, 4]
    days = spark.createDataFrame([(dt.date(2024, 1, d),) for d in range(1, 8)], "ds date")
    cal = spark.createDataFrame([("fair", dt.date(2024, 1, 3), -1, 1)], "holiday string, ds date, lower_window int, upper_window int")
    flags = {r.ds.day: r.fair for r in frames.calendar_join(days, cal).collect()}
    assert [flags[d] for d in range(1, 8)] == [0, 1, 1, 1, 0, 0, 0]
    g = frames.grid(spark, {"a": [1, 2], "b": frames.even_range(0.0, 1.0, 3)})
    assert g.count() == 6


def test_aggregates_and_profiles(people):
    row = frames.global_agg(people, {"age": ["mean", "std", "std_pop", "count"]}).first()
    ages = [30, 25, 30, 41]
    assert math.isclose(row.mean_age, np.mean(ages)) and math.isclose(row.std_age, np.std(ages, ddof=1))
    assert math.isclose(row.std_pop_age, np.std(ages))
    vc = frames.value_counts(people, "age").collect()
    assert (vc[0].age, vc[0].n) == (30, 2)
    share = frames.conditional_share(people, F.col("age") > 26, of="age").first()
    assert share.n == 3 and share.base == 4 and math.isclose(share.pct, 75.0)
    desc = {r.column_name: r for r in frames.describe(people, ["age", "grp"]).collect()}
    assert desc["age"]["count"] == 4 and math.isclose(desc["age"].p50, 30.0)
    assert desc["grp"].unique == 2 and desc["grp"].top == "x" and desc["grp"].freq == 2
    assert frames.correlation(people.withColumn("c", F.lit(1.0)), "age", "c").first().corr is None


def test_windows_sampling_and_reshaping(spark, people):
    filled = {r.id: r.score for r in frames.forward_fill(people, ["score"], ["grp"], ["id"]).collect()}
    assert filled[4] is None  # its group is null and has no earlier value
    idx = {r.id: r.row_index for r in frames.row_index(people, ["id"]).collect()}
    assert idx == {1: 0, 2: 1, 3: 2, 4: 3, 5: 4}
    assert [r.id for r in frames.slice_rows(people, ["id"], 1, 3).orderBy("id").collect()] == [2, 3]
    top = frames.arg_extreme(people.filter("age IS NOT NULL"), "age", ["id", "age"], "id").first()
    assert top.id == 5
    s1 = sorted(r.id for r in frames.sample_rows(people, "id", 3, seed=1).collect())
    s2 = sorted(r.id for r in frames.sample_rows(people.repartition(3), "id", 3, seed=1).collect())
    assert s1 == s2 and len(s1) == 3
    parts = frames.random_split(people, "id", [0.5, 0.5], seed=3)
    ids = [r.id for p in parts for r in p.collect()]
    assert sorted(ids) == [1, 2, 3, 4, 5]
    batches = frames.shuffle_batches(people, "id", 2).groupBy("batch").count().collect()
    assert sorted(r["count"] for r in batches) == [1, 2, 2]
    split = {r.id: r.split for r in frames.ordered_split(people.withColumn("k", F.lit(1)), ["k"], "id", 2).collect()}
    assert [i for i, s in split.items() if s == "test"] == [4, 5] or sorted(i for i, s in split.items() if s == "test") == [4, 5]
    wide = spark.createDataFrame([("a", 1.0, 2.0), ("b", 3.0, 4.0)], "k string, h00 double, h01 double")
    assert frames.transpose(wide, "k").count() == 4
    assert frames.union_all([people.select("id"), people.select("id", "age")]).count() == 10


def test_cleaning_and_features(spark, people):
    assert frames.drop_missing(people, thresh=5).count() == 2
    assert frames.fill_constant(people, 0, ["age"]).filter("age IS NULL").count() == 0
    m = frames.fill_mean(people, ["age"]).filter("id = 2").first().age
    assert m == pytest.approx(np.mean([30, 25, 30, 41]), abs=1)  # cast back to int keeps the integer part
    g = {r.id: r.age for r in frames.fill_group_mean(people.withColumn("age", F.col("age").cast("double")), "age", ["grp"]).collect()}
    assert g[2] == 41.0
    rec = {r.id: r.grp for r in frames.recode(people, "grp", {"x": "ex"}, "keep").collect()}
    assert rec[1] == "ex" and rec[2] == "y"
    d = frames.dummies(people, ["grp"], drop_first=True)
    assert "grp_y" in d.columns and "grp_x" not in d.columns
    wide = frames.dummies(spark.range(1200).withColumn("code", F.concat(F.lit("k"), "id")), ["code"])
    assert len(wide.columns) == 2 + 1200 and wide.filter("id = 1100").select("code_k1100", "code_k1").first() == (1, 0)
    train = people.filter("id <= 3")
    scaled = frames.minmax_scale(train, people, ["score"])
    back = frames.minmax_scale(train, scaled, ["score"], inverse=True)
    assert {r.id: r.score for r in back.collect()}[5] == pytest.approx(7.5)
    std = frames.standard_scale(people, ["age"]).filter("id = 1").first().age
    assert std == pytest.approx(30 / np.std([30, 25, 30, 41], ddof=1))
    bins = {r.id: r.age_bin for r in frames.quantile_bins(people, "age", 4).collect()}
    assert bins[3] == 0 and bins[5] == 3 and bins[1] == bins[4]


def test_scalars(spark):
    df = spark.createDataFrame([("2024-01-31 10:20:00", "hello world", 1745, "12,345.678")], "t string, s string, hhmm int, n string")
    df = df.withColumn("ts", F.to_timestamp("t"))
    r = scalars.date_parts(df, "ts", ["year", "weekday"], "sunday1").first()
    assert r.ts_year == 2024 and r.ts_weekday == 4  # a Wednesday
    assert df.select(scalars.shift_dates("ts", months=1).alias("d")).first().d == dt.date(2024, 2, 29)
    assert df.select(scalars.capitalize("s").alias("c")).first().c == "Hello world"
    assert df.select(scalars.hhmm_hour("hhmm").alias("h")).first().h == 17
    bad = spark.createDataFrame([("31/12/2024 23:59:59",), ("nope",)], "x string")
    got = [r.p for r in bad.select(scalars.parse_datetime("x", "d/M/yyyy HH:mm:ss").alias("p")).collect()]
    assert got[0] == dt.datetime(2024, 12, 31, 23, 59, 59) and got[1] is None
    rf = scalars.round_format(spark.createDataFrame([("2.5",), ("x",)], "v string"), ["v"], 0, "half_even").collect()
    assert rf[0].v == 2.0 and rf[1].v is None
    sm = scalars.softmax_argmax(spark.createDataFrame([([1.0, 3.0, 3.0],)], "a array<double>"), "a").first()
    assert sm.predicted == 1 and math.isclose(sum(sm.probabilities), 1.0)
    proj = spark.createDataFrame([([1.0, 2.0],)], "v array<double>").select(
        scalars.linear_projection("v", [[1.0, 0.0], [0.5, 2.0]], [0.1, 0.2]).alias("p")).first().p
    assert proj == pytest.approx([2.1, 4.2])


def test_text_operators(spark):
    # made-up documents for the test
    df = spark.createDataFrame([(1, "The cat, the hat."), (2, None), (3, "A dog and a cat")], "id long, text string")
    n = text.normalize_text(df, "text").orderBy("id").collect()
    assert n[0].text == "the cat  the hat " and n[1].text == ""
    t = text.tokenize(df, "text", pattern=r"\W+")
    f = text.remove_stop_words(t, "tokens")
    bi = text.ngrams(f, "filtered").orderBy("id").collect()
    assert bi[2].ngrams == ["dog cat"] and bi[0].ngrams == ["cat hat"]
    cv, vocab = text.count_vectorize(f, "filtered", 10, min_df=2)
    assert vocab == ["cat"]


def test_models_and_evaluation(spark):
    rng = np.random.default_rng(0)
    x1, x2 = rng.normal(size=300), rng.normal(size=300)
    y = 3 + 2 * x1 - x2 + rng.normal(scale=0.01, size=300)
    df = spark.createDataFrame(pd.DataFrame({"x1": x1, "x2": x2, "y": y}))
    fit = models.linear_regression(df, ["x1", "x2"], "y")
    assert fit["coefficients"]["x1"] == pytest.approx(2, abs=0.01) and fit["intercept"] == pytest.approx(3, abs=0.01)
    ridge = models.ridge_regression(df, ["x1", "x2"], "y", 10.0)
    a = np.column_stack([x1 - x1.mean(), x2 - x2.mean()])
    w = np.linalg.solve(a.T @ a + 10 * np.eye(2), a.T @ (y - y.mean()))
    assert ridge["coefficients"]["x1"] == pytest.approx(w[0], rel=1e-9)
    lab = df.withColumn("label", (F.col("y") > 3).cast("double"))
    m = models.logistic_regression(lab, ["x1", "x2"], "label")
    pred = m.transform(lab)
    met = models.regression_metrics(pred.withColumn("p", F.col("prediction")), "label", "p").first()
    assert met.mae < 0.2
    pos = df.withColumn("y", F.exp("x1"))
    wp = models.wape(pos.withColumn("yhat", F.col("y") * 1.1), "y", "yhat").first()
    assert wp.wape == pytest.approx(0.1, rel=1e-6)


def test_udf_surface(spark, people):
    def plus_one(s: pd.Series) -> pd.Series:
        return s + 1
    out = udfs.apply_scalar(people.filter("age IS NOT NULL"), plus_one, ["age"], "long", "age1")
    assert sorted(r.age1 for r in out.collect()) == [26, 31, 31, 42]

    def init():
        return {"offset": 100}

    def run(state, batch):
        return pd.DataFrame({"id": batch["id"], "shifted": batch["id"] + state["offset"]})
    b = udfs.apply_batches(people, init, run, "id long, shifted long")
    assert sorted(r.shifted for r in b.collect()) == [101, 102, 103, 104, 105]


def test_sources_roundtrip(spark, scratch_dir):
    # made-up files for the test: two dated CSV files and an IDX image/label pair
    os.makedirs(f"{scratch_dir}/in")
    for d, rows in (("2020-06-07", "1,2\n3,4\n"), ("2020-06-14", "5,6\n")):
        with open(f"{scratch_dir}/in/x_{d}.csv", "w") as fh:
            fh.write(rows)
    from pyspark.sql.types import IntegerType, StructField, StructType
    schema = StructType([StructField("a", IntegerType()), StructField("b", IntegerType())])
    got = files.read_dated_files(spark, f"{scratch_dir}/in/*.csv", schema, start="2020-06-10")
    assert [r.a for r in got.collect()] == [5]
    imgs = bytes(range(2 * 2 * 3))
    with gzip.open(f"{scratch_dir}/t10k-images-idx3-ubyte.gz", "wb") as fh:
        fh.write(struct.pack(">IIII", 2051, 3, 2, 2) + imgs)
    with gzip.open(f"{scratch_dir}/t10k-labels-idx1-ubyte.gz", "wb") as fh:
        fh.write(struct.pack(">II", 2049, 3) + bytes([7, 1, 4]))
    out = files.read_idx_images(spark, f"{scratch_dir}/*images*", f"{scratch_dir}/*labels*").orderBy("position").collect()
    assert [r.label for r in out] == [7, 1, 4] and out[1].pixels == [4, 5, 6, 7]
    files.write_table(spark.createDataFrame([(1, "a"), (2, "b")], "k int, p string"), f"{scratch_dir}/t", partition_by=["p"])
    assert spark.read.parquet(f"{scratch_dir}/t").count() == 2


def test_series_operators(spark):
    df = spark.createDataFrame([("s", dt.date(2024, 1, d), float(d)) for d in range(1, 11)], "sid string, ds date, y double")
    fr = series.future_frame(df, "sid", 5)
    assert fr.count() == 15
    masked = series.mask_outliers(df, [("2024-01-03", "2024-01-06")])
    assert sorted(r.ds.day for r in masked.filter("y IS NULL").collect()) == [4, 5]


def test_prepare_images_scales_to_unit_range(spark):
    df = spark.createDataFrame([(1, list(range(16)))], "id long, pixels array<int>")
    out = scoring.prepare_images(df, "pixels", 4, 4, 2).first().image
    assert len(out) == 4 and 0.0 <= min(out) and max(out) <= 1.0 and out[0] == 0.0
