from quarry.plans import stocks
from tests.oracle import assert_same


def test_yearly_report_matches_sql(spark, sf001):
    n = assert_same(stocks.stock_yearly_report(spark, sf001), stocks.STOCK_YEARLY_REPORT_SQL, sf001, ["year"])
    assert n > 0


def test_yearly_report_on_odd_rows(spark, odd):
    assert_same(stocks.stock_yearly_report(spark, odd), stocks.STOCK_YEARLY_REPORT_SQL, odd, ["year"])


def test_ties_resolve_to_earliest_date_then_key(spark):
    rows = [(1, 10.0, "2020-03-01"), (2, 10.0, "2020-01-05"), (3, 5.0, "2020-01-01"),
            (4, None, "2020-02-01"), (5, 7.0, None), (6, 300000.0, "2021-06-01"), (7, 300000.0, "2021-06-01")]
    df = spark.createDataFrame(rows, "k long, p double, d string").selectExpr("k", "p", "to_timestamp(d) AS d")
    out = {r.year: r for r in stocks.yearly_price_report(df, "p", "d", "k", 8.0).collect()}
    assert str(out[2020].max_price_date) == "2020-01-05"
    assert out[2020].n == 3 and abs(out[2020].pct_above - 200.0 / 3) < 1e-9
    assert out[2021].max_price == 300000.0 and out[2021].n == 2
