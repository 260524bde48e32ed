"""The deployed scoring services' request log: selecting, querying and evaluating logged predictions.

Each request is logged once per delivery, so repeated rows are collapsed on request_id. A logged
response is a JSON object with the predicted class name and its probability; joining it to the
visit's true label gives the scored pairs that every evaluation job reduces to grouped counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import metrics
from quarry.sources import read_table

CLASS_NAMES = {"not-diabetic": 0, "diabetic": 1}
RESPONSE_FIELDS = "map<string,string>"


def requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "service_requests").dropDuplicates(["request_id"])


def file_date(file_name: Column) -> Column:
    """The date in a 'batch_YYYY-MM-DD/' folder of the file name; null when absent or invalid."""
    text = F.regexp_extract(file_name, r"(?:^|/)batch_(\d{4}-\d{2}-\d{2})/", 1)
    return F.when(text != "", F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))


def dated_file_selection(spark: SparkSession, folder: str, start: str = "2024-03-01",
                         end: str = "2024-03-31") -> DataFrame:
    """Requests whose folder date lies in March 2024 (the date in the name decides)."""
    r = requests(spark, folder).select("request_id", "file_name", file_date(F.col("file_name")).alias("file_date"))
    return r.filter(F.col("file_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def parsed_response(df: DataFrame) -> DataFrame:
    """Adds ``_resp``: the response as a map when it is a JSON object, else null."""
    return df.withColumn("_resp", F.when(F.json_object_keys("response").isNotNull(),
                                         F.from_json("response", RESPONSE_FIELDS)))


def prediction_log(df: DataFrame, service: str, start: str, end: str) -> DataFrame:
    """Logged inputs and predictions of one service with start <= received_ts < end.

    Filters run before de-duplication (repeats are exact copies), so they reach the scan.
    """
    ts = F.col("received_ts")
    sel = df.filter((F.col("service") == service)
                    & (ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz")))
    sel = sel.dropDuplicates(["request_id"])
    sel = parsed_response(sel).filter(F.col("_resp").isNotNull())
    return sel.select("request_id", "received_ts", "file_name", "payload",
                      F.col("_resp")["prediction"].alias("prediction"),
                      F.col("_resp")["probability"].try_cast("double").alias("probability"))


def prediction_log_query(spark: SparkSession, folder: str) -> DataFrame:
    """Inputs and predictions logged by diabetes-svc-v2 during April 2024."""
    raw = read_table(spark, folder, "service_requests")
    return prediction_log(raw, "diabetes-svc-v2", "2024-04-01 00:00:00", "2024-05-01 00:00:00")


def scored_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """(service, request_id, y, yhat, score) for logged predictions of visits with a known label."""
    r = parsed_response(requests(spark, folder)).filter(F.col("_resp").isNotNull())
    name = F.col("_resp")["prediction"]
    yhat = F.when(name == "diabetic", F.lit(1)).when(name == "not-diabetic", F.lit(0))
    r = r.select("service", "request_id", "visit_id", yhat.alias("yhat"),
                 F.col("_resp")["probability"].try_cast("double").alias("score")).filter(F.col("yhat").isNotNull())
    truth = (read_table(spark, folder, "patient_visits").filter(F.col("Diabetic").isNotNull())
             .select("visit_id", F.col("Diabetic").cast("int").alias("y")))
    return r.join(truth, "visit_id")


def service_classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per service: accuracy, per-class precision/recall/F1/support, macro and weighted means."""
    return metrics.classification_report(scored_pairs(spark, folder), ["service"])


def service_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Per service: the four true/predicted counts and each one's share of its true class."""
    return metrics.confusion_matrix(scored_pairs(spark, folder), ["service"])


def service_roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Per service: false and true positive rates at each distinct logged probability."""
    return metrics.roc_curve(scored_pairs(spark, folder), ["service"])


def service_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Per service: area under the ROC curve of the logged probabilities."""
    return metrics.roc_auc(scored_pairs(spark, folder), ["service"])


def service_log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Per service: mean binary cross-entropy of the logged probabilities (clipped to 1e-15)."""
    return metrics.log_loss(scored_pairs(spark, folder), ["service"])


# ---------------------------------------------------------------------------------------------
# DuckDB statements of the same answers, used by the tests.

DATED_FILE_SELECTION_SQL = r"""
WITH r AS (SELECT DISTINCT ON (request_id) request_id, file_name,
                  CAST(try_strptime(regexp_extract(file_name, '(?:^|/)batch_(\d{4}-\d{2}-\d{2})/', 1), '%Y-%m-%d') AS DATE)
                    AS file_date FROM service_requests)
SELECT * FROM r WHERE file_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
"""

PREDICTION_LOG_QUERY_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM service_requests)
SELECT request_id, received_ts, file_name, payload, response ->> 'prediction' AS prediction,
       TRY_CAST(response ->> 'probability' AS DOUBLE) AS probability
FROM r WHERE service = 'diabetes-svc-v2' AND received_ts >= TIMESTAMP '2024-04-01' AND received_ts < TIMESTAMP '2024-05-01'
  AND json_valid(response) AND json_type(response) = 'OBJECT'
"""

PAIRS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM service_requests),
p AS (SELECT service, request_id, visit_id,
             CASE response ->> 'prediction' WHEN 'diabetic' THEN 1 WHEN 'not-diabetic' THEN 0 END AS yhat,
             TRY_CAST(response ->> 'probability' AS DOUBLE) AS score
      FROM r WHERE json_valid(response) AND json_type(response) = 'OBJECT'),
pairs AS (SELECT p.*, CAST(v.Diabetic AS INTEGER) AS y FROM p JOIN patient_visits v ON p.visit_id = v.visit_id
          WHERE p.yhat IS NOT NULL AND v.Diabetic IS NOT NULL)
"""

SERVICE_CONFUSION_MATRIX_SQL = PAIRS_SQL + """,
cells AS (SELECT service, t AS true_class, q AS predicted_class FROM (SELECT DISTINCT service FROM pairs),
          (VALUES (0), (1)) a(t), (VALUES (0), (1)) b(q)),
c AS (SELECT cells.*, count(pairs.request_id) AS n FROM cells LEFT JOIN pairs
        ON pairs.service = cells.service AND pairs.y = cells.true_class AND pairs.yhat = cells.predicted_class
      GROUP BY ALL)
SELECT *, CASE WHEN sum(n) OVER (PARTITION BY service, true_class) > 0
               THEN n / sum(n) OVER (PARTITION BY service, true_class) END AS row_share FROM c
"""

SERVICE_CLASSIFICATION_REPORT_SQL = PAIRS_SQL + """,
w AS (SELECT service, count_if(y = 0 AND yhat = 0) AS n00, count_if(y = 0 AND yhat = 1) AS n01,
             count_if(y = 1 AND yhat = 0) AS n10, count_if(y = 1 AND yhat = 1) AS n11 FROM pairs GROUP BY service),
k AS (SELECT service, n00 + n01 + n10 + n11 AS tot,
             coalesce(n00 / nullif(n00 + n10, 0), 0) AS p0, coalesce(n00 / nullif(n00 + n01, 0), 0) AS r0,
             coalesce(n11 / nullif(n11 + n01, 0), 0) AS p1, coalesce(n11 / nullif(n11 + n10, 0), 0) AS r1,
             n00 + n01 AS s0, n10 + n11 AS s1, n00 + n11 AS ok FROM w),
f AS (SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1 FROM k)
SELECT service, '0' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT service, '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT service, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, tot FROM f
UNION ALL SELECT service, 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(tot, 0), 0),
                 coalesce((r0 * s0 + r1 * s1) / nullif(tot, 0), 0), coalesce((f0 * s0 + f1 * s1) / nullif(tot, 0), 0), tot FROM f
UNION ALL SELECT service, 'accuracy', NULL, NULL, coalesce(ok / nullif(tot, 0), 0), tot FROM f
"""

SERVICE_ROC_CURVE_SQL = PAIRS_SQL + """,
s AS (SELECT service, score AS threshold, count_if(y = 1) AS pos, count_if(y = 0) AS neg FROM pairs
      WHERE score IS NOT NULL GROUP BY ALL)
SELECT service, threshold,
       CASE WHEN sum(neg) OVER (PARTITION BY service) > 0 THEN sum(neg) OVER w / sum(neg) OVER (PARTITION BY service) END AS fpr,
       CASE WHEN sum(pos) OVER (PARTITION BY service) > 0 THEN sum(pos) OVER w / sum(pos) OVER (PARTITION BY service) END AS tpr
FROM s WINDOW w AS (PARTITION BY service ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

SERVICE_ROC_AUC_SQL = PAIRS_SQL + """,
s AS (SELECT service, score, count_if(y = 1) AS pos, count_if(y = 0) AS neg FROM pairs WHERE score IS NOT NULL GROUP BY ALL),
b AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY service ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM s)
SELECT service, sum(pos) AS n_pos, sum(neg) AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM b GROUP BY service
"""

SERVICE_LOG_LOSS_SQL = PAIRS_SQL + """
SELECT service, count(*) AS n,
       avg(-(y * ln(least(greatest(score, 1e-15), 1 - 1e-15)) + (1 - y) * ln(1 - least(greatest(score, 1e-15), 1 - 1e-15)))) AS log_loss
FROM pairs WHERE score IS NOT NULL GROUP BY service
"""
