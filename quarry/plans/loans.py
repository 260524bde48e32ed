"""Consumer loans: cleaning into a model table, missing values, default rates, bins and codes.

The preparation builds a binary repaid label, numeric term, mortgage
counts filled from the mean of loans with the same total_acc, rare ownership levels merged,
postal code and credit-line year extracted, leaking or free-text columns dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.profile import missing_profile
from quarry.operators.stats import attach_totals, percentile_columns
from quarry.session import publish
from quarry.sources import read_table

PREPARED_COLUMNS = ["loan_id", "loan_repaid", "loan_amnt", "term_months", "int_rate", "installment", "sub_grade",
                    "home_ownership", "annual_inc", "verification_status", "purpose", "dti", "earliest_cr_year",
                    "open_acc", "pub_rec", "revol_bal", "revol_util", "total_acc", "initial_list_status",
                    "application_type", "mort_acc", "pub_rec_bankruptcies", "zip_code"]
CATEGORY_COLUMNS = ["sub_grade", "home_ownership", "purpose", "verification_status", "application_type"]
# Ownership levels too rare to keep on their own; they are merged into OTHER.
RARE_OWNERSHIP = ["NONE", "ANY"]


def loans(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "loans")


def _trim_ws(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def mortgage_means(raw: DataFrame) -> DataFrame:
    """Mean number of mortgage accounts among loans with the same ``total_acc``."""
    return raw.groupBy("total_acc").agg(F.avg("mort_acc").alias("_mort_mean"))


def loan_features(raw: DataFrame, means: DataFrame) -> DataFrame:
    """The model table's columns for every loan; ``loan_repaid`` is null while the outcome is unknown.

    Missing mortgage counts are filled from ``means`` (see ``mortgage_means``).
    """
    filled = (raw.join(means, "total_acc", "left")
              .withColumn("mort_acc", F.coalesce(F.col("mort_acc"), F.col("_mort_mean"))))
    label = (F.when(F.col("loan_status") == "Fully Paid", F.lit(1))
             .when(F.col("loan_status") == "Charged Off", F.lit(0)))
    out = (filled.withColumn("loan_repaid", label)
           .withColumn("term_months", F.regexp_extract("term", r"(\d+)", 1).cast("int"))
           .withColumn("home_ownership", F.when(F.col("home_ownership").isin(*RARE_OWNERSHIP), F.lit("OTHER"))
                       .otherwise(F.col("home_ownership")))
           .withColumn("zip_code", F.substring(_trim_ws(F.col("address")), -5, 5))
           .withColumn("earliest_cr_year", F.regexp_extract(_trim_ws(F.col("earliest_cr_line")), r"(\d{4})$", 1)
                       .try_cast("int")))
    return out.select(*PREPARED_COLUMNS)


def prepare_loans(raw: DataFrame) -> DataFrame:
    """The model table: one row per loan with a known outcome and complete credit history fields."""
    return loan_features(raw, mortgage_means(raw)).filter(
        "loan_repaid is not null and revol_util is not null and pub_rec_bankruptcies is not null")


def loan_feature_preparation(spark: SparkSession, folder: str) -> DataFrame:
    """Clean raw loans into the model table."""
    return publish(prepare_loans(loans(spark, folder)), "loans")


def loan_missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per loan column (nulls, plus NaN in floating columns), as counts and percent."""
    return missing_profile(loans(spark, folder))


def loan_grade_default_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Loans and charge-off rate per grade and sub-grade."""
    return (loans(spark, folder).groupBy("grade", "sub_grade")
            .agg(F.count(F.lit(1)).alias("n_loans"), F.count_if(F.col("loan_status") == "Charged Off").alias("n_charged_off"))
            .withColumn("charged_off_rate", F.col("n_charged_off") / F.col("n_loans")))


def quantile_bins(df: DataFrame, column: str, q: int = 10) -> DataFrame:
    """Adds ``<column>_bin`` in 0..q-1: the number of interpolated q-quantile edges strictly below."""
    probs = {f"_e{k}": k / q for k in range(1, q)}
    edges = percentile_columns(df, [], column, probs)
    x = F.col(column).cast("double")
    bin_ = sum((F.col(name) < x).cast("int") for name in probs)
    return attach_totals(df, edges).withColumn("_bin", F.when(x.isNotNull(), bin_)).drop(*probs)


def loan_income_quantile_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Each loan's annual-income decile, 0 to 9, with ties never split."""
    out = quantile_bins(loans(spark, folder).select("loan_id", "annual_inc"), "annual_inc", 10)
    return out.select("loan_id", "annual_inc", F.col("_bin").cast("int").alias("income_bin"))


def category_codes(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per (column, level): frequency, code by falling frequency (ties by value), level count, width."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                          for c in columns])).alias("x")).select("x.*").filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    by_col = Window.partitionBy("column_name")
    coded = (counts.withColumn("code", (F.row_number().over(by_col.orderBy(F.col("n").desc(), F.col("value"))) - 1).cast("int"))
             .withColumn("n_levels", F.count(F.lit(1)).over(by_col).cast("int")))
    return coded.withColumn("embed_width", F.least(F.lit(50), F.floor((F.col("n_levels") + 1) / 2)).cast("int"))


def loan_category_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Integer codes of the loan category levels, with cardinality and embedding width."""
    return category_codes(loans(spark, folder), CATEGORY_COLUMNS)


LOAN_FEATURE_PREPARATION_SQL = r"""
WITH g AS (SELECT total_acc, avg(mort_acc) AS m FROM loans GROUP BY total_acc),
f AS (SELECT l.* REPLACE (coalesce(l.mort_acc, g.m) AS mort_acc) FROM loans l LEFT JOIN g ON l.total_acc = g.total_acc)
SELECT loan_id, CASE loan_status WHEN 'Fully Paid' THEN 1 ELSE 0 END AS loan_repaid, loan_amnt,
       CAST(regexp_extract(term, '(\d+)', 1) AS INTEGER) AS term_months, int_rate, installment, sub_grade,
       CASE WHEN home_ownership IN ('NONE', 'ANY') THEN 'OTHER' ELSE home_ownership END AS home_ownership,
       annual_inc, verification_status, purpose, dti,
       TRY_CAST(regexp_extract(regexp_replace(earliest_cr_line, '^\s+|\s+$', '', 'g'), '(\d{4})$', 1) AS INTEGER) AS earliest_cr_year,
       open_acc, pub_rec, revol_bal, revol_util, total_acc, initial_list_status, application_type, mort_acc,
       pub_rec_bankruptcies, right(regexp_replace(address, '^\s+|\s+$', '', 'g'), 5) AS zip_code
FROM f WHERE loan_status IN ('Fully Paid', 'Charged Off') AND revol_util IS NOT NULL AND pub_rec_bankruptcies IS NOT NULL
"""

LOAN_GRADE_DEFAULT_RATES_SQL = """
SELECT grade, sub_grade, count(*) AS n_loans, count_if(loan_status = 'Charged Off') AS n_charged_off,
       count_if(loan_status = 'Charged Off') / count(*) AS charged_off_rate
FROM loans GROUP BY 1, 2
"""

LOAN_INCOME_QUANTILE_BINS_SQL = """
WITH e AS (SELECT quantile_cont(annual_inc, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS q FROM loans)
SELECT loan_id, annual_inc, CAST(len(list_filter(e.q, lambda x: x < annual_inc)) AS INTEGER) AS income_bin FROM loans, e
"""

LOAN_CATEGORY_CODES_SQL = """
WITH long AS (SELECT unnest(['sub_grade', 'home_ownership', 'purpose', 'verification_status', 'application_type']) AS column_name,
                     unnest([sub_grade, home_ownership, purpose, verification_status, application_type]) AS value FROM loans),
c AS (SELECT column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value, n,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1 AS INTEGER) AS code,
       CAST(count(*) OVER (PARTITION BY column_name) AS INTEGER) AS n_levels,
       CAST(least(50, (count(*) OVER (PARTITION BY column_name) + 1) // 2) AS INTEGER) AS embed_width
FROM c
"""

# loans columns in table order, and which of them are floating point
LOAN_COLUMNS = ["loan_id", "loan_amnt", "term", "int_rate", "installment", "grade", "sub_grade", "emp_title",
                "emp_length", "home_ownership", "annual_inc", "verification_status", "issue_d", "loan_status",
                "purpose", "title", "dti", "earliest_cr_line", "open_acc", "pub_rec", "revol_bal", "revol_util",
                "total_acc", "initial_list_status", "application_type", "mort_acc", "pub_rec_bankruptcies", "address"]
LOAN_FLOAT_COLUMNS = {"loan_amnt", "int_rate", "installment", "annual_inc", "dti", "open_acc", "pub_rec", "revol_bal",
                      "revol_util", "total_acc", "mort_acc", "pub_rec_bankruptcies"}

LOAN_MISSING_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) + {'count_if(isnan(' + c + '))' if c in LOAN_FLOAT_COLUMNS else '0'} AS n_null, "
    f"100.0 * (count(*) - count({c}) + {'count_if(isnan(' + c + '))' if c in LOAN_FLOAT_COLUMNS else '0'}) / count(*) AS null_pct FROM loans"
    for c in LOAN_COLUMNS)
