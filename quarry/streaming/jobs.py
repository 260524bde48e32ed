"""Streaming jobs over file streams of the tables: weekly drift, request scoring, queue intake.

Each job reads a table folder as a file stream, keeps its state in a checkpoint below the shared
folder, and writes every micro-batch through ``foreachBatch`` into a folder named after the batch
id. A replayed batch (after a failure or restart) rewrites the same folder, so sinks are
exactly-once; results are read back from the sink folders.
"""

from __future__ import annotations

from bisect import bisect

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from quarry.plans import diabetes, process, requests as req
from quarry.plans.diabetes_models import FEATURES, parse_payloads, scoring_model
from quarry.operators.evaluation import class_probability
from quarry.functions.time import epoch_micros, monday_week_start, ntz_as_instant
from quarry.session import fresh_work_path, materialize
from quarry.sources import read_table
from quarry.sources.tables import stream_table


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _batch_writer(path: str):
    """Write each micro-batch to its own folder; a replayed batch overwrites the same folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def read_sink(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path).drop("batch")
    except AnalysisException:
        return spark.createDataFrame([], schema)


# ---------------------------------------------------------------------------------------------
# Weekly drift

#: A week is closed once a visit of this many days after its Monday has been seen: the week itself and 24 hours.
CLOSED_AFTER = 8
BINS_SCHEMA = "week_start date, feature string, bin int, _c bigint, _sum double, batch bigint"
DRIFT_SCHEMA = ("week_start date, feature string, n_target bigint, baseline_mean double, target_mean double, "
                "mean_shift double, psi double, ks double")


def run_drift_stream(spark: SparkSession, folder: str, out: str, checkpoint: str, max_files: int | None = None,
                     stream_folder: str | None = None) -> None:
    """Count visits per week, feature and bin as they arrive, and report each week once it is closed.

    The baseline comes from the table in ``folder``; arriving files are read from ``stream_folder`` (the
    same folder by default). Below ``out``, every micro-batch writes its bin counts, the latest day it saw, the drift of the
    weeks it closed, and the visits that came after their week had closed (``late``). These small tables are
    the stream's state: a batch reads what earlier ones left, so a replayed batch writes the same rows again.
    """
    static = diabetes.visits(spark, folder)
    day = F.col("visit_date").cast("date")
    base = static.filter(day.between(F.lit(diabetes.BASELINE_START).cast("date"), F.lit(diabetes.BASELINE_END).cast("date")))
    ref, base_counts = (materialize(part) for part in diabetes.baseline_profile(base, diabetes.FEATURES))
    closes = F.date_add("week_start", CLOSED_AFTER)

    def write(batch: DataFrame, number: int) -> None:
        def keep(rows: DataFrame, name: str) -> None:
            rows.write.mode("overwrite").parquet(f"{out}/{name}/batch={number}")

        batch = batch.filter("visit_date is not null").withColumn("week_start", monday_week_start(day)).persist()
        before = _stored(spark, f"{out}/latest", "day date, batch bigint").filter(F.col("batch") < number).agg(F.max("day")).first()[0]
        latest = max((d for d in (before, batch.agg(F.max(day)).first()[0]) if d), default=None)
        target = batch.filter(day >= F.lit(diabetes.TARGET_START).cast("date"))
        late = F.coalesce(closes <= F.lit(before).cast("date"), F.lit(False))
        keep(target.filter(late).drop("week_start"), "late")
        values = diabetes.long_features(target.filter(~late), diabetes.FEATURES, ["week_start"]).join(F.broadcast(ref), "feature")
        bins = values.groupBy("week_start", "feature", diabetes._bin_of(F.col("value")).alias("bin")).agg(
            F.count("*").alias("_c"), F.sum("value").alias("_sum"))
        # A row without feature says that the week had visits, with or without values.
        seen = target.filter(~late).select("week_start", F.lit(None).cast("string"), F.lit(None).cast("int"), F.lit(0).cast("long"), F.lit(0.0))
        keep(bins.union(seen.distinct()), "bins")
        closing = (closes <= F.lit(latest).cast("date")) & ~late
        held = _stored(spark, f"{out}/bins", BINS_SCHEMA).filter((F.col("batch") <= number) & closing)
        keep(drift_from_bins(held, ref, base_counts), "drift")
        keep(spark.createDataFrame([(latest,)], "day date"), "latest")
        batch.unpersist()

    stream = stream_table(spark, stream_folder or folder, "patient_visits", static.schema, max_files)
    run_to_end(stream.writeStream.foreachBatch(write), checkpoint)


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What micro-batches have written below ``path``; nothing before the first one."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def drift_from_bins(bins: DataFrame, ref: DataFrame, base_counts: DataFrame) -> DataFrame:
    """Drift of the weeks in ``bins`` (week_start, feature, bin, _c, _sum), by the batch job's formulas."""
    counts = bins.filter("feature is not null").groupBy("week_start", "feature", "bin").agg(F.sum("_c").alias("_c"), F.sum("_sum").alias("_sum"))
    stats = counts.groupBy("week_start", "feature").agg(F.sum("_c").alias("n_target"), (F.sum("_sum") / F.sum("_c")).alias("target_mean"))
    return diabetes.drift_measures(bins.select("week_start").distinct(), counts.drop("_sum"), stats, ref, base_counts, diabetes.FEATURES)


def drift_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly drift of visits read as a stream; a week is reported once 24 hours past its end."""
    root = fresh_work_path(spark, "drift_stream")
    run_drift_stream(spark, folder, root, f"{root}/checkpoint")
    return read_drift(spark, root)


def read_drift(spark: SparkSession, out: str) -> DataFrame:
    return _stored(spark, f"{out}/drift", DRIFT_SCHEMA).select(*[part.split()[0] for part in DRIFT_SCHEMA.split(", ")])


def read_late_visits(spark: SparkSession, out: str) -> DataFrame:
    """Visits that came after their week had closed and changed no row."""
    return spark.read.parquet(f"{out}/late").drop("batch")


# ---------------------------------------------------------------------------------------------
# Request scoring

SCORED_SCHEMA = ("request_id bigint, file_name string, Pregnancies double, PlasmaGlucose double, "
                 "DiastolicBloodPressure double, TricepsThickness double, SerumInsulin double, BMI double, "
                 "DiabetesPedigree double, Age double, predicted_class int, probability double, line string")


def run_scoring_stream(spark: SparkSession, folder: str, model: PipelineModel, out: str, checkpoint: str,
                       max_files: int | None = None) -> None:
    static = read_table(spark, folder, "service_requests")
    stream = stream_table(spark, folder, "service_requests", static.schema, max_files).dropDuplicates(["request_id"])
    parsed = parse_payloads(stream)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        valid = batch.filter(F.col("reason").isNull()).select("request_id", "file_name", *FEATURES)
        scored = model.transform(valid).select(
            "request_id", "file_name", *FEATURES, F.col("prediction").cast("int").alias("predicted_class"),
            class_probability().alias("probability"))
        scored = scored.withColumn("line", F.concat(F.col("file_name"), F.lit(": "), F.col("predicted_class").cast("string")))
        scored.write.mode("overwrite").parquet(f"{out}/scored/batch={batch_id}")
        batch.filter(F.col("reason").isNotNull()).select("request_id", "reason").write.mode("overwrite").parquet(
            f"{out}/rejects/batch={batch_id}")
        batch.unpersist()

    run_to_end(parsed.writeStream.foreachBatch(write), checkpoint)


def scoring_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Requests scored as they arrive with the registered diabetes model; each request once."""
    root = fresh_work_path(spark, "scoring_stream")
    run_scoring_stream(spark, folder, scoring_model(spark, folder), root, f"{root}/checkpoint")
    return read_scored(spark, root)


def read_scored(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(SCORED_SCHEMA).parquet(f"{root}/scored").drop("batch")
    except AnalysisException:
        return spark.createDataFrame([], SCORED_SCHEMA)


# ---------------------------------------------------------------------------------------------
# Queue intake

HORIZON_SECONDS = 7 * 24 * 3600
OUTBOX_SCHEMA = StructType([StructField(c, LongType() if c == "request_id" else StringType()) for c in req.OUTBOX_COLUMNS])
STATE_SCHEMA = StructType([StructField("emitted_us", ArrayType(LongType()))])


def _emit_within_horizon(key, pdfs, state):
    """Emit a request unless an emitted request of its reference lies within the horizon.

    State per reference: the times of its emitted requests, in order. They lie over seven days apart, so a
    reference has at most 53 a year, and a request is compared with its two neighbours only. Requests may arrive in any order and however
    late; as emitted rows can't be taken back, a late one also gives way to a request that follows it.
    """
    frames = [p for p in pdfs if not p.empty]
    if not frames:
        return
    emitted = sorted(state.get[0]) if state.exists else []
    rows = pd.concat(frames).sort_values(["event_us", "request_id"])
    keep = []
    for r in rows.itertuples(index=False):
        ts = int(r.event_us)
        place = bisect(emitted, ts)
        if all(abs(ts - other) > HORIZON_SECONDS * 1_000_000 for other in emitted[max(0, place - 1):place + 1]):
            keep.append(r)
            emitted.insert(place, ts)
    state.update((emitted,))
    if keep:
        yield pd.DataFrame(keep)[req.OUTBOX_COLUMNS]


def queue_candidates(stream: DataFrame) -> DataFrame:
    """Queue-item requests passing every check except the repeated-reference rule, each id once."""
    parsed = req.parse_body(stream)
    known = F.lit(False)
    folder_id, name = req.text_value("folderID"), req.text_value("name")
    for fid, qname, _ in req.KNOWN_QUEUES:
        known = known | F.coalesce((folder_id == fid) & (name == qname), F.lit(False))
    checks = req._key_checks(req.QUEUE_KEYS) + [(known, "unknown queue")]
    rest = F.map_filter(F.col("_body"), lambda k, v: ~k.isin(*req.QUEUE_NAMED))
    return parsed.withColumn("reason", req.first_failure(checks)).filter(F.col("reason").isNull()).select(
        "request_id", ntz_as_instant("submitted_ts").alias("submitted_ts"), epoch_micros("submitted_ts").alias("event_us"),
        name.alias("queue_name"), folder_id.alias("folder_id"), req.text_value("reference").alias("reference"),
        req.text_value("priority").alias("priority"), req.text_value("deadline").alias("due_date"),
        req.text_value("postpone").alias("defer_date"), F.to_json(rest).alias("specific_content"))


def run_queue_stream(spark: SparkSession, folder: str, out: str, checkpoint: str, max_files: int | None = None) -> None:
    static = read_table(spark, folder, "queue_requests")
    stream = (stream_table(spark, folder, "queue_requests", static.schema, max_files)
              .filter(F.col("kind") == "queue_item").dropDuplicates(["request_id"]))
    cands = queue_candidates(stream)
    with_ref = cands.filter(F.col("reference").isNotNull())
    no_ref = cands.filter(F.col("reference").isNull()).select(*req.OUTBOX_COLUMNS)
    emitted = with_ref.groupBy("folder_id", "queue_name", "reference").applyInPandasWithState(
        _emit_within_horizon, OUTBOX_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    both = emitted.unionByName(no_ref)
    run_to_end(both.writeStream.outputMode("append").foreachBatch(_batch_writer(out)), checkpoint)


def queue_item_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming queue intake emitting each queue reference at most once per seven days."""
    root = fresh_work_path(spark, "queue_item_stream")
    run_queue_stream(spark, folder, f"{root}/outbox", f"{root}/checkpoint")
    return read_sink(spark, f"{root}/outbox", OUTBOX_SCHEMA)


# ---------------------------------------------------------------------------------------------
# Case status

STATUS_SCHEMA = ("case_id string, n_events bigint, last_activity string, last_event_ts timestamp_ntz, "
                 "last_resource string, is_open boolean")


def run_case_status_stream(spark: SparkSession, folder: str, out: str, checkpoint: str, max_files: int | None = None,
                           stream_folder: str | None = None) -> None:
    """Write the new status of every case that a micro-batch of events touches.

    No event is too late to count, so there is no watermark: state holds each event id and one row per case.
    """
    events = stream_table(spark, stream_folder or folder, "process_events", process.PROCESS_EVENTS_SCHEMA, max_files)
    log = (events.filter("activity is not null and event_ts is not null").dropDuplicates(["case_id", "event_id"])
           .withColumn("activity", F.regexp_replace("activity", r"^\s+|\s+$", "")))
    last = F.max(F.struct(*process.CASE_ORDER, "activity", "resource")).alias("last")
    status = log.groupBy("case_id").agg(F.count(F.lit(1)).alias("n_events"), last).select(
        "case_id", "n_events", F.col("last.activity").alias("last_activity"), F.col("last.event_ts").alias("last_event_ts"),
        F.col("last.resource").alias("last_resource"), (F.col("last.activity") != process.CLOSE).alias("is_open"))
    run_to_end(status.writeStream.outputMode("update").foreachBatch(_batch_writer(out)), checkpoint)


def read_case_status(spark: SparkSession, path: str) -> DataFrame:
    """The status table: of every case the row that was written last."""
    try:
        rows = spark.read.schema(f"{STATUS_SCHEMA}, batch bigint").parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], STATUS_SCHEMA)
    columns = [c for c in rows.columns if c not in ("case_id", "batch")]
    return rows.groupBy("case_id").agg(F.max_by(F.struct(*columns), "batch").alias("s")).select("case_id", "s.*")


def case_status_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Current status of every bill case, kept up to date as events arrive in any order."""
    root = fresh_work_path(spark, "case_status_stream")
    run_case_status_stream(spark, folder, f"{root}/status", f"{root}/checkpoint")
    return read_case_status(spark, f"{root}/status")
