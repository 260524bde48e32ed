import numpy as np
import pytest

from quarry.plans import taxi
from tests.oracle import assert_same, duck_over

CASES = [
    (taxi.taxi_trip_preparation, taxi.TAXI_TRIP_PREPARATION_SQL, ["trip_id"]),
    (taxi.taxi_fare_profile, taxi.TAXI_FARE_PROFILE_SQL, ["column_name"]),
    (taxi.taxi_fare_histogram, taxi.TAXI_FARE_HISTOGRAM_SQL, ["bin"]),
    (taxi.taxi_fare_box_stats, taxi.TAXI_FARE_BOX_STATS_SQL, ["paymentType"]),
    (taxi.taxi_pickup_density, taxi.TAXI_PICKUP_DENSITY_SQL, ["lat_cell", "lon_cell"]),
    (taxi.taxi_hourly_pattern, taxi.TAXI_HOURLY_PATTERN_SQL, ["day_of_week", "hour_of_day"]),
    (taxi.taxi_trip_great_circle, taxi.TAXI_TRIP_GREAT_CIRCLE_SQL, ["trip_id"]),
    (taxi.taxi_fare_outlier_trim, taxi.TAXI_FARE_OUTLIER_TRIM_SQL, ["trip_id"]),
    (taxi.taxi_monthly_sample, taxi.TAXI_MONTHLY_SAMPLE_SQL, ["trip_id"]),
    (taxi.taxi_fare_linear_fit, taxi.TAXI_FARE_LINEAR_FIT_SQL, ["term"]),
    (taxi.taxi_fare_ridge_fit, taxi.TAXI_FARE_RIDGE_FIT_SQL, ["term"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql, key):
    assert_same(job(spark, sf001), sql, sf001, key, rel=1e-6)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql, key):
    assert_same(job(spark, odd), sql, odd, key, rel=1e-6)


def test_polynomial_fit_matches_numpy(spark, sf001):
    y = np.zeros(24)
    con = duck_over(sf001)
    for h, n in con.execute(taxi.PREPARED_SQL + "SELECT hour_of_day, count(*) FROM prep GROUP BY 1").fetchall():
        y[h] = n
    got = {(r.degree, r.power): (r.coefficient, r.r2) for r in taxi.taxi_hourly_polynomial_fit(spark, sf001).collect()}
    hours = np.arange(24.0)
    for d in range(1, 5):
        coef = np.polynomial.polynomial.polyfit(hours, y, d)
        fitted = np.polynomial.polynomial.polyval(hours, coef)
        r2 = 1 - ((y - fitted) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        for p in range(d + 1):
            c, g_r2 = got[(d, p)]
            assert np.isclose(c, coef[p], rtol=1e-6, atol=1e-6)
            assert np.isclose(g_r2, r2, rtol=1e-9)


def test_outlier_trim_keeps_exact_count(spark):
    # made-up amounts with ties for the test
    rows = [(i, float(i % 7)) for i in range(1, 451)]
    df = spark.createDataFrame(rows, "trip_id long, totalAmount double")
    out = taxi.trim_top_fraction(df, [df.totalAmount.desc(), df.trip_id.desc()], 0.01)
    kept = {r.trip_id for r in out.collect()}
    dropped = sorted(set(range(1, 451)) - kept)
    assert len(kept) == 450 - 4
    assert dropped == sorted(sorted(rows, key=lambda r: (-r[1], -r[0]))[i][0] for i in range(4))
