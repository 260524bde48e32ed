import datetime
import glob
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quarry.plans import diabetes_models, process
from quarry.streaming import jobs


def _split_table(src_folder, name, dst, parts):
    """Copy one table as several files ordered by a column, so files arrive one by one."""
    table = pq.read_table(os.path.join(src_folder, f"{name}.parquet"))
    n = table.num_rows
    step = -(-n // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(dst, f"{name}_{i:02d}.parquet"))


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_drift_stream_restart_gives_same_rows(spark, sf001, scratch_dir):
    src = f"{scratch_dir}/src"
    os.makedirs(src)
    _split_table(sf001, "patient_visits", src, 4)
    later = sorted(glob.glob(f"{src}/patient_visits_0[23].parquet"))
    hold = f"{scratch_dir}/hold"
    os.makedirs(hold)
    for p in later:
        os.rename(p, os.path.join(hold, os.path.basename(p)))
    out, ck = f"{scratch_dir}/drift", f"{scratch_dir}/ck"
    jobs.run_drift_stream(spark, sf001, out, ck, max_files=1, stream_folder=src)
    for p in sorted(glob.glob(f"{hold}/*.parquet")):
        os.rename(p, os.path.join(src, os.path.basename(p)))
    jobs.run_drift_stream(spark, sf001, out, ck, max_files=1, stream_folder=src)
    whole_out, whole_ck = f"{scratch_dir}/drift2", f"{scratch_dir}/ck2"
    jobs.run_drift_stream(spark, sf001, whole_out, whole_ck, stream_folder=src)
    cols = ["week_start", "feature", "n_target"]
    assert _rows(jobs.read_drift(spark, out), cols) == _rows(jobs.read_drift(spark, whole_out), cols)


def test_scoring_stream_equals_batch(spark, sf001, scratch_dir):
    model = diabetes_models.scoring_model(spark, sf001)
    jobs.run_scoring_stream(spark, sf001, model, scratch_dir, f"{scratch_dir}/ck")
    streamed = jobs.read_scored(spark, scratch_dir)
    batch, _ = diabetes_models.score_requests(model, diabetes_models.read_table(spark, sf001, "service_requests"))
    cols = ["request_id", "predicted_class", "line"]
    assert _rows(streamed, cols) == _rows(batch, cols)
    assert streamed.count() == streamed.select("request_id").distinct().count()


def test_case_status_counts_late_events_and_restarts(spark, sf001, scratch_dir):
    src, held = f"{scratch_dir}/src", f"{scratch_dir}/held"
    os.makedirs(src)
    os.makedirs(held)
    _split_table(sf001, "process_events", src, 4)
    first = os.path.join(src, "process_events_00.parquet")
    os.rename(first, os.path.join(held, "process_events_00.parquet"))
    out, checkpoint = f"{scratch_dir}/status", f"{scratch_dir}/checkpoint"
    jobs.run_case_status_stream(spark, sf001, out, checkpoint, max_files=1, stream_folder=src)
    # the oldest events come last, after a restart, and once more as a copy
    for name in ("process_events_00.parquet", "process_events_90.parquet"):
        pq.write_table(pq.read_table(os.path.join(held, "process_events_00.parquet")), os.path.join(src, name))
        jobs.run_case_status_stream(spark, sf001, out, checkpoint, max_files=1, stream_folder=src)
    log = process.load_log(spark, sf001)
    last = F.max_by(F.struct("activity", "event_ts", "resource"), F.struct("event_ts", "event_id"))
    want = log.groupBy("case_id").agg(F.count("*").alias("n"), last.alias("l")).select(
        "case_id", "n", "l.activity", "l.event_ts", "l.resource", (F.col("l.activity") != "Close case").alias("is_open"))
    got = jobs.read_case_status(spark, out)
    assert want.exceptAll(got).count() == 0 and got.count() == want.count()
