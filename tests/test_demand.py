import pytest
from pyspark.sql import functions as F

from quarry.plans import demand as dm
from tests.oracle import assert_same

CASES = [
    (dm.demand_latest_snapshot, dm.DEMAND_LATEST_SNAPSHOT_SQL, ["series_id", "ds"]),
    (dm.demand_price_forward_fill, dm.DEMAND_PRICE_FORWARD_FILL_SQL, ["series_id", "ds"]),
    (dm.demand_sequence_windows, dm.DEMAND_SEQUENCE_WINDOWS_SQL, ["series_id", "ds"]),
    (dm.demand_trend_lines, dm.DEMAND_TREND_LINES_SQL, ["series_id"]),
    (dm.forecast_design_features, dm.FORECAST_DESIGN_FEATURES_SQL, ["series_id", "ds"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql, key):
    assert_same(job(spark, sf001), sql, sf001, key, rel=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql, key):
    assert_same(job(spark, odd), sql, odd, key, rel=1e-9, abs_tol=1e-9)


def test_incremental_upsert_equals_full_load(spark, odd):
    raw = dm.raw_demand(spark, odd)
    micros = F.unix_micros(F.col("loaded_ts").cast("timestamp"))
    cut = raw.agg(F.percentile_approx(micros, 0.6)).first()[0]
    first, later = raw.filter(micros <= cut), raw.filter(micros > cut)
    stored = dm.upsert_snapshot(None, first)
    dm.upsert_snapshot(stored, later)
    again = dm.upsert_snapshot(stored, later)
    full = dm.latest_snapshot(raw)
    cols = dm.SNAPSHOT_COLUMNS
    assert again.select(*cols).exceptAll(full.select(*cols)).count() == 0
    assert full.select(*cols).exceptAll(again.select(*cols)).count() == 0
