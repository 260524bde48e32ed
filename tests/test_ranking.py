from quarry.operators.ranking import global_position, running_totals, top_k_per_group
from quarry.operators.stats import exact_percentiles


def test_global_position_is_a_permutation_on_any_layout(spark):
    # made-up values with many ties and a hot value, for the test
    rows = [(i, (i * 7) % 13 if i % 3 else 5) for i in range(2000)]
    base = spark.createDataFrame(rows, "k long, v long")
    for df in (base, base.repartition(5), base.repartition(3).cache()):
        got = sorted((r.position, r.v, r.k) for r in global_position(df, ["v", "k"]).collect())
        assert [p for p, _, _ in got] == list(range(1, 2001))
        assert [(v, k) for _, v, k in got] == sorted((v, k) for k, v in rows)


def test_running_totals_per_group(spark):
    rows = [("a", 3, 1.0), ("a", 1, 2.0), ("a", 2, 4.0), ("b", 1, 10.0), ("b", 5, 1.0)]
    df = spark.createDataFrame(rows, "g string, o int, v double")
    got = {(r.g, r.o): r.c for r in running_totals(df, ["g"], ["o"], {"c": "v"}).collect()}
    assert got == {("a", 1): 2.0, ("a", 2): 6.0, ("a", 3): 7.0, ("b", 1): 10.0, ("b", 5): 11.0}
    excl = {(r.g, r.o): r.c for r in running_totals(df, ["g"], ["o"], {"c": "v"}, inclusive=False).collect()}
    assert excl == {("a", 1): 0.0, ("a", 2): 2.0, ("a", 3): 6.0, ("b", 1): 0.0, ("b", 5): 10.0}


def test_exact_percentiles_match_numpy(spark):
    import numpy as np
    rng = np.random.default_rng(1)
    vals = [float(x) for x in rng.integers(0, 20, 999)] + [None, float("nan")]
    df = spark.createDataFrame([(i % 2, v) for i, v in enumerate(vals)], "g int, v double")
    got = {(r.g, r.prob): r.value for r in exact_percentiles(df, ["g"], "v", [0.1, 0.5, 0.9]).collect()}
    for g in (0, 1):
        arr = np.array([v for i, v in enumerate(vals) if i % 2 == g and v is not None and v == v])
        for p in (0.1, 0.5, 0.9):
            assert abs(got[(g, p)] - np.quantile(arr, p)) < 1e-9


def test_top_k_per_group_keeps_k_with_ties_broken(spark):
    rows = [("m", i % 4, i) for i in range(50)]
    df = spark.createDataFrame(rows, "g string, u int, id int")
    got = sorted((r.u, r.id) for r in top_k_per_group(df, ["g"], ["u", "id"], 5).collect())
    assert got == sorted((u, i) for _, u, i in rows)[:5]
