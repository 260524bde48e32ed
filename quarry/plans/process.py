"""Process mining over a bill-payment event log.

Every job starts from :func:`event_log`: the raw extract with repeated rows removed, activity names
trimmed, and rows without an activity or end time set aside. The log is hash-partitioned by
``case_id`` once; the case-order window (event_ts, then event_id) and every per-case
aggregate reuse that partitioning, so the tag rules cost one shuffle of the events.

Measures follow the standard definitions of process mining (throughput, processing and waiting
time, directly-follows relations, variants, handovers); the tag rules are the bill process's
compliance and efficiency checks, and ``tag_catalog`` carries their names and scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from quarry.functions.time import days_between, hours_between
from quarry.operators.ranking import global_position
from quarry.operators.stats import attach_totals, exact_percentiles
from quarry.session import materialize, publish
from quarry.sources import read_table

PROCESS_EVENTS_SCHEMA = StructType([
    StructField("event_id", LongType()),
    StructField("case_id", StringType()),
    StructField("activity", StringType()),
    StructField("event_ts", TimestampNTZType()),
    StructField("start_ts", TimestampNTZType()),
    StructField("resource", StringType()),
    StructField("team", StringType()),
    StructField("event_cost", DoubleType()),
    StructField("automated", BooleanType()),
    StructField("source_system", StringType()),
    StructField("loaded_ts", TimestampNTZType()),
])

# Activity names of the bill-payment process that the tag rules refer to.
RECEIVE = "Receive bill"
DETAILS = "Request missing details"
TERMS = "Check contract terms"
REVIEW = "Final review"
APPROVE = "Approve bill"
PAY = "Release payment"
CLOSE = "Close case"
STANDARD_PATH = ["Receive bill", "Capture bill data", "Match purchase order", "Final review",
                 "Approve bill", "Release payment", "Close case"]
PAYMENT_TEAM = "Treasury"
OTHER_TEAM = "Other"
LARGE_AMOUNT = 750000.0

CASE_ORDER = ["event_ts", "event_id"]


def case_window() -> Window:
    """Events of one case in case order: event_ts, then event_id."""
    return Window.partitionBy("case_id").orderBy(*CASE_ORDER)


def _trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _pos(ts: str = "event_ts", eid: str = "event_id") -> Column:
    """Sortable position of an event in case order."""
    return F.struct(F.col(ts), F.col(eid))


def raw_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "process_events", PROCESS_EVENTS_SCHEMA)


def event_log(raw: DataFrame) -> DataFrame:
    """Repeated rows dropped (one row per event_id), activity trimmed, unusable rows left out.

    Copies share their event_id and every other column, so de-duplicating on (case_id, event_id)
    is de-duplicating on event_id, and it runs on the case partitioning the jobs need anyway.
    """
    return (raw.filter(F.col("activity").isNotNull() & F.col("event_ts").isNotNull())
            .repartition("case_id")
            .dropDuplicates(["case_id", "event_id"])
            .withColumn("activity", _trim_ws(F.col("activity"))))


def load_log(spark: SparkSession, folder: str) -> DataFrame:
    return event_log(raw_events(spark, folder))


def _n_cases(log: DataFrame) -> DataFrame:
    return log.agg(F.count_distinct("case_id").alias("_cases"))


# ---------------------------------------------------------------------------------------------
# Ingest


def ingest_event_log(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw extract into the clean log (with ``event_month``) and a quarantine table."""
    dedup = raw.dropDuplicates(["event_id"])
    clean = (dedup.filter(F.col("activity").isNotNull() & F.col("event_ts").isNotNull())
             .withColumn("activity", _trim_ws(F.col("activity")))
             .withColumn("event_month", F.trunc(F.col("event_ts").cast("date"), "month")))
    quarantine = (dedup.filter(F.col("activity").isNull() | F.col("event_ts").isNull())
                  .select("event_id", F.when(F.col("activity").isNull(), F.lit("missing activity"))
                          .otherwise(F.lit("missing event_ts")).alias("reason")))
    return clean, quarantine


def event_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Store the clean log by month (``event_log``) and the unusable rows with a reason (``event_log_quarantine``)."""
    clean, quarantine = ingest_event_log(raw_events(spark, folder))
    publish(quarantine, "event_log_quarantine")
    return publish(clean, "event_log", ("event_month",)).select(clean.columns)


# ---------------------------------------------------------------------------------------------
# Case, activity and resource measures


def case_summary_of(log: DataFrame, cases: DataFrame) -> DataFrame:
    per_case = log.groupBy("case_id").agg(
        F.min("event_ts").alias("case_start"),
        F.max("event_ts").alias("case_end"),
        F.count(F.lit(1)).alias("n_events"),
        F.coalesce(F.sum(hours_between("start_ts", "event_ts")), F.lit(0.0)).alias("processing_hours"),
        F.sum("event_cost").alias("total_cost"))
    per_case = per_case.withColumn("throughput_days", days_between("case_start", "case_end"))
    return (per_case.join(cases.select("case_id", "case_type", "amount"), "case_id", "left")
            .select("case_id", "case_start", "case_end", "n_events", "throughput_days",
                    "processing_hours", "total_cost", "case_type", "amount"))


def case_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per case: start, end, events, throughput days, processing hours, cost, type and amount."""
    return case_summary_of(load_log(spark, folder), read_table(spark, folder, "process_cases"))


def activity_summary_of(log: DataFrame) -> DataFrame:
    stepped = log.withColumn("_prev_end", F.lag("event_ts").over(case_window()))
    waiting = F.when(F.col("_prev_end").isNotNull(),
                     hours_between("_prev_end", F.coalesce(F.col("start_ts"), F.col("event_ts"))))
    per_activity = stepped.groupBy("activity").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("case_id").alias("n_cases"),
        F.sum("event_cost").alias("total_cost"),
        F.avg(hours_between("start_ts", "event_ts")).alias("mean_processing_hours"),
        F.avg(waiting).alias("mean_waiting_hours"))
    return (attach_totals(per_activity, _n_cases(log))
            .withColumn("case_share", F.col("n_cases") / F.col("_cases"))
            .select("activity", "n_events", "n_cases", "case_share", "total_cost",
                    "mean_processing_hours", "mean_waiting_hours"))


def activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per activity: events, cases, case share, cost, mean processing and waiting hours."""
    return activity_summary_of(load_log(spark, folder))


def rework_cost_of(log: DataFrame) -> DataFrame:
    """Per activity: how often it repeats within a case, and what the repeats cost in money and hours."""
    occurrence = F.row_number().over(Window.partitionBy("case_id", "activity").orderBy(*CASE_ORDER))
    repeated = log.withColumn("_repeat", occurrence > 1)

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_repeat"), value)), F.lit(0.0))

    return repeated.groupBy("activity").agg(F.count_if("_repeat").alias("n_repeats"), total(F.col("event_cost")).alias("rework_cost"),
                                            total(hours_between("start_ts", "event_ts")).alias("rework_hours"))


def case_rework_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Cost and hours spent on doing an activity again within the same case."""
    return rework_cost_of(load_log(spark, folder))


def automation_rate_of(log: DataFrame, by: str = "activity") -> DataFrame:
    return (log.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count("automated").alias("n_known"),
        F.count_if(F.col("automated")).alias("n_automated"))
        .withColumn("automation_rate", F.try_divide(F.col("n_automated").cast("double"), F.col("n_known"))))


def automation_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of automated events per activity, over events whose flag is known."""
    return automation_rate_of(load_log(spark, folder))


def resource_workload_of(log: DataFrame) -> DataFrame:
    per_resource = log.filter(F.col("resource").isNotNull()).groupBy("resource").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("activity").alias("n_activities"),
        F.count_distinct("case_id").alias("n_cases"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"))
    return (attach_totals(per_resource, _n_cases(log))
            .withColumn("case_share", F.col("n_cases") / F.col("_cases"))
            .select("resource", "n_events", "n_activities", "n_cases", "case_share",
                    "first_event_ts", "last_event_ts"))


def resource_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Per resource: events, distinct activities, cases, share of all cases, active period."""
    return resource_workload_of(load_log(spark, folder))


def handover_network_of(log: DataFrame) -> DataFrame:
    nxt = log.withColumn("_next_resource", F.lead("resource").over(case_window()))
    pairs = nxt.filter(F.col("resource").isNotNull() & F.col("_next_resource").isNotNull()
                       & (F.col("resource") != F.col("_next_resource")))
    return (pairs.groupBy(F.col("resource").alias("from_resource"), F.col("_next_resource").alias("to_resource"))
            .agg(F.count(F.lit(1)).alias("n_handovers"), F.count_distinct("case_id").alias("n_cases")))


def handover_network(spark: SparkSession, folder: str) -> DataFrame:
    """How often work passes from one resource to the next within a case."""
    return handover_network_of(load_log(spark, folder))


def directly_follows_of(log: DataFrame) -> DataFrame:
    nxt = (log.withColumn("_target", F.lead("activity").over(case_window()))
           .withColumn("_target_ts", F.lead("event_ts").over(case_window()))
           .filter(F.col("_target").isNotNull()))
    return (nxt.groupBy(F.col("activity").alias("source"), F.col("_target").alias("target"))
            .agg(F.count(F.lit(1)).alias("n_transitions"),
                 F.count_distinct("case_id").alias("n_cases"),
                 F.avg(hours_between("event_ts", "_target_ts")).alias("mean_hours")))


def directly_follows_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Process map: directly-follows edges with transitions, cases and mean hours between."""
    return directly_follows_of(load_log(spark, folder))


# ---------------------------------------------------------------------------------------------
# Traces, variants and conformance


def case_traces(log: DataFrame) -> DataFrame:
    """One row per case: its activities in case order. A case is small; its trace is one array."""
    return (log.groupBy("case_id")
            .agg(F.sort_array(F.collect_list(F.struct("event_ts", "event_id", "activity"))).alias("_evs"))
            .select("case_id", F.transform("_evs", lambda e: e["activity"]).alias("trace")))


def variants_of(log: DataFrame) -> DataFrame:
    per_variant = case_traces(log).groupBy(F.col("trace").alias("variant")).agg(F.count(F.lit(1)).alias("n_cases"))
    ranked = global_position(per_variant, [F.col("n_cases").desc(), F.col("variant").asc()], "variant_rank")
    return (attach_totals(ranked, _n_cases(log))
            .select("variant", "n_cases", (F.col("n_cases") / F.col("_cases")).alias("case_share"),
                    F.size("variant").alias("n_steps"), F.col("variant_rank").cast("int")))


def variant_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct activity sequences with cases, share, length and rank (most cases first)."""
    return variants_of(load_log(spark, folder))


def reference_trace_table(traces: DataFrame) -> DataFrame:
    """Reference models as ``(trace, models)``: each distinct trace with the models owning it."""
    steps = traces.select("model_name", "trace_id", "position", _trim_ws(F.col("activity")).alias("activity"))
    per_trace = (steps.groupBy("model_name", "trace_id")
                 .agg(F.sort_array(F.collect_list(F.struct("position", "activity"))).alias("_s"))
                 .select("model_name", F.transform("_s", lambda s: s["activity"]).alias("trace")))
    return per_trace.groupBy("trace").agg(F.sort_array(F.collect_set("model_name")).alias("matched_models"))


def conformance_of(log: DataFrame, traces: DataFrame) -> DataFrame:
    refs = reference_trace_table(traces)
    return (case_traces(log).join(refs, "trace", "left")
            .select("case_id", F.col("matched_models").isNotNull().alias("conforming"),
                    F.coalesce(F.col("matched_models"), F.array().cast("array<string>")).alias("matched_models")))


def conformance_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per case: does its trace equal a reference model's trace, and which models."""
    return conformance_of(load_log(spark, folder), read_table(spark, folder, "reference_traces"))


def tag_sequence_of(log: DataFrame, pattern: list[str] | None = None, standard: list[str] | None = None) -> DataFrame:
    pattern = pattern or [REVIEW, APPROVE, PAY]
    standard = standard or STANDARD_PATH
    pat = F.array(*[F.lit(a) for a in pattern])
    k = len(pattern)
    t = F.col("trace")
    contains = F.when(F.size(t) >= k, F.exists(F.sequence(F.lit(1), F.size(t) - (k - 1)),
                                                lambda i: F.slice(t, i, k) == pat)).otherwise(F.lit(False))
    return case_traces(log).select(
        "case_id", (t == F.array(*[F.lit(a) for a in standard])).alias("is_standard_path"),
        contains.alias("has_review_approve_pay"))


def tag_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Per case: is it the standard path; does review, approve, pay occur as adjacent steps."""
    return tag_sequence_of(load_log(spark, folder))


# ---------------------------------------------------------------------------------------------
# Tag rules, one row per case


def _is(activity: str) -> Column:
    return F.col("activity") == F.lit(activity)


def _first_pos(activity: str) -> Column:
    return F.min(F.when(_is(activity), _pos()))


def tag_activity_presence_of(log: DataFrame) -> DataFrame:
    return log.groupBy("case_id").agg(
        F.coalesce(F.bool_or(_is(DETAILS)), F.lit(False)).alias("has_details_request"),
        F.coalesce(F.bool_or(F.col("team") == F.lit(OTHER_TEAM)), F.lit(False)).alias("other_team_involved"))


def tag_activity_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Per case: has a missing-details request; did team Other take part."""
    return tag_activity_presence_of(load_log(spark, folder))


def tag_case_endpoints_of(log: DataFrame) -> DataFrame:
    ends = log.groupBy("case_id").agg(F.min_by("activity", _pos()).alias("first_activity"),
                                      F.max_by("activity", _pos()).alias("last_activity"))
    return ends.select("case_id", "first_activity", "last_activity",
                       (F.col("first_activity") != F.lit(RECEIVE)).alias("wrong_first_step"),
                       (F.col("last_activity") != F.lit(CLOSE)).alias("open_case"))


def tag_case_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Per case: first and last activity, wrong first step, still open."""
    return tag_case_endpoints_of(load_log(spark, folder))


def tag_rework_of(log: DataFrame) -> DataFrame:
    return (log.groupBy("case_id", "activity").agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") >= 2))


def tag_rework(spark: SparkSession, folder: str) -> DataFrame:
    """Every activity occurring two or more times in a case, with its count."""
    return tag_rework_of(load_log(spark, folder))


def tag_directly_follows_of(log: DataFrame, a: str = REVIEW, b: str = PAY) -> DataFrame:
    nxt = log.withColumn("_next", F.lead("activity").over(case_window()))
    followed = _is(a) & F.coalesce(F.col("_next") == F.lit(b), F.lit(False))
    per_case = nxt.groupBy("case_id").agg(F.count_if(_is(a)).alias("n_a"),
                                          F.count_if(followed).alias("_n_followed"))
    return per_case.select("case_id", "n_a", (F.col("_n_followed") > 0).alias("some_followed"),
                           ((F.col("n_a") > 0) & (F.col("_n_followed") == F.col("n_a"))).alias("every_followed"),
                           (F.col("_n_followed") == 0).alias("none_followed"))


def tag_directly_follows(spark: SparkSession, folder: str) -> DataFrame:
    """Per case: is some, every or no Final review directly followed by Release payment."""
    return tag_directly_follows_of(load_log(spark, folder))


def tag_eventually_follows_of(log: DataFrame, a: str = APPROVE, b: str = PAY) -> DataFrame:
    per_case = log.groupBy("case_id").agg(
        F.count_if(_is(a)).alias("n_a"),
        F.min(F.when(_is(a), _pos())).alias("_first_a"),
        F.max(F.when(_is(a), _pos())).alias("_last_a"),
        F.max(F.when(_is(b), _pos())).alias("_last_b"))
    some = F.coalesce(F.col("_first_a") < F.col("_last_b"), F.lit(False))
    every = F.coalesce(F.col("_last_a") < F.col("_last_b"), F.lit(False))
    return per_case.select("case_id", "n_a", some.alias("some_followed"), every.alias("every_followed"),
                           (~some).alias("none_followed"))


def tag_eventually_follows(spark: SparkSession, folder: str) -> DataFrame:
    """Per case: is some, every or no Approve bill followed later by Release payment."""
    return tag_eventually_follows_of(load_log(spark, folder))


def tag_throughput_limits_of(log: DataFrame, case_limit_days: float = 5.0, pay_limit_days: float = 15.0) -> DataFrame:
    per_case = log.groupBy("case_id").agg(
        days_between(F.min("event_ts"), F.max("event_ts")).alias("throughput_days"),
        _first_pos(RECEIVE).alias("_recv"), _first_pos(PAY).alias("_pay"))
    r2p = days_between(F.col("_recv.event_ts"), F.col("_pay.event_ts"))
    return per_case.select("case_id", "throughput_days",
                           (F.col("throughput_days") < F.lit(case_limit_days)).alias("under_5_days"),
                           r2p.alias("receive_to_pay_days"),
                           (r2p > F.lit(pay_limit_days)).alias("slow_payment"))


def tag_throughput_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Per case: throughput against 5 days; first receipt to first payment against 15 days."""
    return tag_throughput_limits_of(load_log(spark, folder))


def tag_slower_repeat_of(log: DataFrame, activity: str = TERMS) -> DataFrame:
    occ = (log.filter(_is(activity))
           .withColumn("_k", F.row_number().over(Window.partitionBy("case_id").orderBy(*CASE_ORDER)))
           .withColumn("_h", hours_between("start_ts", "event_ts")))
    per_case = (occ.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.when(F.col("_k") == 1, F.col("_h"))).alias("first_hours"),
        F.max(F.when(F.col("_k") == 2, F.col("_h"))).alias("second_hours"))
        .filter(F.col("_n") >= 2))
    return per_case.select("case_id", "first_hours", "second_hours",
                           (F.col("second_hours") > F.col("first_hours")).alias("slower_second"))


def tag_slower_repeat(spark: SparkSession, folder: str) -> DataFrame:
    """Cases whose second Check contract terms took longer than the first."""
    return tag_slower_repeat_of(load_log(spark, folder))


def _payment_counts(log: DataFrame) -> DataFrame:
    return log.groupBy("case_id").agg(F.count_if(_is(PAY)).alias("n_payments"),
                                      F.count_if(_is(APPROVE)).alias("_n_approvals"))


def tag_large_unapproved_of(log: DataFrame, cases: DataFrame, limit: float = LARGE_AMOUNT) -> DataFrame:
    large = cases.filter(F.col("amount") > F.lit(limit)).select("case_id", "amount")
    return (_payment_counts(log).join(large, "case_id")
            .filter((F.col("n_payments") > 0) & (F.col("_n_approvals") == 0))
            .select("case_id", "amount", "n_payments"))


def tag_large_unapproved(spark: SparkSession, folder: str) -> DataFrame:
    """Bills over 750,000 that were paid and never approved."""
    return tag_large_unapproved_of(load_log(spark, folder), read_table(spark, folder, "process_cases"))


def tag_four_eyes_of(log: DataFrame, a: str = APPROVE, b: str = PAY) -> DataFrame:
    return (log.filter(F.col("resource").isNotNull())
            .groupBy("case_id", "resource")
            .agg(F.count_if(_is(a)).alias("n_approvals"), F.count_if(_is(b)).alias("n_payments"))
            .filter((F.col("n_approvals") > 0) & (F.col("n_payments") > 0)))


def tag_four_eyes(spark: SparkSession, folder: str) -> DataFrame:
    """Cases where one resource both approved the bill and released its payment."""
    return tag_four_eyes_of(load_log(spark, folder))


def tag_unauthorised_payment_of(log: DataFrame, activity: str = PAY, team: str = PAYMENT_TEAM) -> DataFrame:
    return (log.filter(_is(activity) & F.col("team").isNotNull() & (F.col("team") != F.lit(team)))
            .select("event_id", "case_id", "resource", "team", "event_ts"))


def tag_unauthorised_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Release payment events done by a team other than Treasury."""
    return tag_unauthorised_payment_of(load_log(spark, folder))


def case_tags(log: DataFrame, cases: DataFrame) -> DataFrame:
    """All catalog tags per case, ``(case_id, tags array<string>)``, from one pass over the log.

    The windows and the aggregate are keyed by case, so they reuse the log's partitioning; the
    approver and payer sets are bounded by the case's events.
    """
    stepped = (log.withColumn("_next", F.lead("activity").over(case_window()))
               .withColumn("_k", F.row_number().over(Window.partitionBy("case_id", "activity").orderBy(*CASE_ORDER)))
               .withColumn("_h", hours_between("start_ts", "event_ts")))
    per_case = stepped.groupBy("case_id").agg(
        F.bool_or(_is(DETAILS)).alias("_details"),
        F.bool_or(F.col("team") == F.lit(OTHER_TEAM)).alias("_other"),
        F.count_if(_is(REVIEW)).alias("_n_review"),
        F.count_if(_is(PAY)).alias("_n_pay"),
        F.count_if(_is(APPROVE)).alias("_n_approve"),
        F.min_by("activity", _pos()).alias("_first"),
        F.max_by("activity", _pos()).alias("_last"),
        F.bool_or(_is(REVIEW) & (F.col("_next") == F.lit(PAY))).alias("_review_to_pay"),
        _first_pos(RECEIVE).alias("_recv"), _first_pos(PAY).alias("_pay"),
        F.max(F.when(_is(TERMS) & (F.col("_k") == 1), F.col("_h"))).alias("_terms1"),
        F.max(F.when(_is(TERMS) & (F.col("_k") == 2), F.col("_h"))).alias("_terms2"),
        F.bool_or(_is(PAY) & F.col("team").isNotNull() & (F.col("team") != F.lit(PAYMENT_TEAM))).alias("_unauth"),
        F.collect_set(F.when(_is(APPROVE), F.col("resource"))).alias("_approvers"),
        F.collect_set(F.when(_is(PAY), F.col("resource"))).alias("_payers"))
    per_case = per_case.withColumn("_one_user", F.size(F.array_intersect("_approvers", "_payers")) > 0)
    large = cases.filter(F.col("amount") > F.lit(LARGE_AMOUNT)).select("case_id", F.lit(True).alias("_large"))
    flags = per_case.join(large, "case_id", "left")
    unapproved_pay = (F.col("_n_pay") > 0) & (F.col("_n_approve") == 0)
    rules = [
        ("Details requested", F.col("_details")),
        ("Other team involved", F.col("_other")),
        ("Repeated final review", F.col("_n_review") >= 2),
        ("Repeated payment", F.col("_n_pay") >= 2),
        ("Wrong first step", F.col("_first") != F.lit(RECEIVE)),
        ("Open case", F.col("_last") != F.lit(CLOSE)),
        ("Paid without approval", unapproved_pay),
        ("Review straight to payment", F.col("_review_to_pay")),
        ("Slow payment", days_between(F.col("_recv.event_ts"), F.col("_pay.event_ts")) > F.lit(15.0)),
        ("Slower second terms check", F.col("_terms2") > F.col("_terms1")),
        ("Large bill paid unapproved", F.coalesce(F.col("_large"), F.lit(False)) & unapproved_pay),
        ("Approved and paid by one user", F.col("_one_user")),
        ("Payment by unauthorised team", F.col("_unauth")),
    ]
    tags = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
                    lambda x: x.isNotNull())
    return flags.select("case_id", tags.alias("tags"))


def case_tag_list(spark: SparkSession, folder: str) -> DataFrame:
    """Per case in the log: the catalog tags it carries, in catalog rule order (empty when none)."""
    return case_tags(load_log(spark, folder), read_table(spark, folder, "process_cases"))


def tag_score_summary_of(log: DataFrame, cases: DataFrame, catalog: DataFrame) -> DataFrame:
    tags = materialize(case_tags(log, cases))
    counts = tags.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("_n"))
    cat = catalog.dropDuplicates(["tag"]).select("tag_type", "tag", "tag_score")
    joined = attach_totals(cat.join(counts, "tag", "left"), tags.agg(F.count(F.lit(1)).alias("_cases")))
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return joined.select("tag_type", "tag", "tag_score", n.alias("n_cases"),
                         (n / F.col("_cases")).alias("case_share"),
                         (n * F.col("tag_score")).cast("long").alias("total_score"))


def tag_score_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog tag: cases tagged, share of all cases, total score (zero counts included)."""
    return tag_score_summary_of(load_log(spark, folder), read_table(spark, folder, "process_cases"),
                                read_table(spark, folder, "tag_catalog"))


def due_date_report_of(log: DataFrame, cases: DataFrame, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    paid = log.groupBy("case_id").agg(_first_pos(PAY).alias("_pay")).select(
        "case_id", F.col("_pay.event_ts").alias("paid_ts"))
    due = cases.filter(F.col("due_date").isNotNull()).select("case_id", "due_date")
    as_of_date = F.to_date(F.lit(as_of))
    joined = paid.join(due, "case_id")
    paid_day = F.col("paid_ts").cast("date")
    status = (F.when(F.col("paid_ts").isNotNull(),
                     F.when(paid_day <= F.col("due_date"), F.lit("paid on time")).otherwise(F.lit("paid late")))
              .otherwise(F.when(as_of_date > F.col("due_date"), F.lit("open overdue")).otherwise(F.lit("open not due"))))
    days_late = F.datediff(F.coalesce(paid_day, as_of_date), F.col("due_date"))
    return joined.select("case_id", "due_date", "paid_ts", status.alias("status"), days_late.cast("int").alias("days_late"))


def due_date_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per case with a due date: payment time, on time or late, days late (open cases at 2025-01-01)."""
    return due_date_report_of(load_log(spark, folder), read_table(spark, folder, "process_cases"))


# ---------------------------------------------------------------------------------------------
# Cohort comparison


def period_comparison_of(log: DataFrame, year_a: int = 2023, year_b: int = 2024) -> DataFrame:
    rework = (log.groupBy("case_id", "activity").agg(F.count(F.lit(1)).alias("_c"))
              .groupBy("case_id").agg(F.max("_c").alias("_max_repeat")))
    per_case = (log.groupBy("case_id").agg(
        F.year(F.min("event_ts")).alias("year"),
        F.count(F.lit(1)).alias("n_events"),
        days_between(F.min("event_ts"), F.max("event_ts")).alias("throughput_days"),
        F.sum("event_cost").alias("cost"))
        .join(rework, "case_id")
        .filter(F.col("year").isin(year_a, year_b)))
    by_year = per_case.groupBy("year").agg(
        F.count(F.lit(1)).cast("double").alias("n_cases"),
        F.avg("n_events").alias("mean_events_per_case"),
        F.avg("throughput_days").alias("mean_throughput_days"),
        F.avg((F.col("_max_repeat") >= 2).cast("double")).alias("rework_share"),
        F.avg("cost").alias("mean_case_cost"))
    medians = (exact_percentiles(per_case, ["year"], "throughput_days", [0.5])
               .select("year", F.col("value").alias("median_throughput_days")))
    wide = by_year.join(medians, "year", "left")
    measures = ["n_cases", "mean_events_per_case", "mean_throughput_days", "median_throughput_days",
                "rework_share", "mean_case_cost"]
    long = wide.select("year", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])).alias("m"))
    long = long.select("year", "m.measure", "m.value")
    out = long.groupBy("measure").agg(
        F.max(F.when(F.col("year") == year_a, F.col("value"))).alias(f"value_{year_a}"),
        F.max(F.when(F.col("year") == year_b, F.col("value"))).alias(f"value_{year_b}"))
    all_measures = log.sparkSession.createDataFrame([(m,) for m in measures], "measure string")
    out = all_measures.join(out, "measure", "left")
    return out.select("measure", f"value_{year_a}", f"value_{year_b}",
                      (F.col(f"value_{year_b}") - F.col(f"value_{year_a}")).alias("difference"))


def period_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Process measures for cases started in 2023 against 2024, with differences."""
    return period_comparison_of(load_log(spark, folder))


# ---------------------------------------------------------------------------------------------
# DuckDB statements of the same answers, used by the tests.

LOG_SQL = r"""
WITH log AS (
  SELECT DISTINCT ON (event_id) event_id, case_id,
         regexp_replace(activity, '^\s+|\s+$', '', 'g') AS activity, event_ts, start_ts, resource, team,
         event_cost, automated, source_system, loaded_ts
  FROM process_events WHERE activity IS NOT NULL AND event_ts IS NOT NULL),
ncases AS (SELECT count(DISTINCT case_id) AS c FROM log),
ordered AS (
  SELECT *, lag(event_ts) OVER w AS prev_ts, lead(activity) OVER w AS next_act,
         lead(event_ts) OVER w AS next_ts, lead(resource) OVER w AS next_res,
         row_number() OVER w AS k
  FROM log WINDOW w AS (PARTITION BY case_id ORDER BY event_ts, event_id))
"""

CASE_SUMMARY_SQL = LOG_SQL + """
SELECT l.case_id, min(event_ts) AS case_start, max(event_ts) AS case_end, count(*) AS n_events,
       (epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 1e6 / 86400 AS throughput_days,
       coalesce(sum((epoch_us(event_ts) - epoch_us(start_ts)) / 1e6 / 3600), 0) AS processing_hours,
       sum(event_cost) AS total_cost, any_value(c.case_type) AS case_type, any_value(c.amount) AS amount
FROM log l LEFT JOIN process_cases c ON l.case_id = c.case_id GROUP BY l.case_id
"""

ACTIVITY_SUMMARY_SQL = LOG_SQL + """
SELECT activity, count(*) AS n_events, count(DISTINCT case_id) AS n_cases,
       count(DISTINCT case_id) / any_value(ncases.c) AS case_share, sum(event_cost) AS total_cost,
       avg((epoch_us(event_ts) - epoch_us(start_ts)) / 1e6 / 3600) AS mean_processing_hours,
       avg(CASE WHEN prev_ts IS NOT NULL THEN (epoch_us(coalesce(start_ts, event_ts)) - epoch_us(prev_ts)) / 1e6 / 3600 END)
         AS mean_waiting_hours
FROM ordered, ncases GROUP BY activity
"""

CASE_REWORK_COST_SQL = LOG_SQL + """,
nth AS (SELECT *, row_number() OVER (PARTITION BY case_id, activity ORDER BY event_ts, event_id) > 1 AS again FROM log)
SELECT activity, count_if(again) AS n_repeats, coalesce(sum(event_cost) FILTER (again), 0) AS rework_cost,
       coalesce(sum((epoch_us(event_ts) - epoch_us(start_ts)) / 1e6 / 3600) FILTER (again), 0) AS rework_hours
FROM nth GROUP BY activity
"""

AUTOMATION_RATE_SQL = LOG_SQL + """
SELECT activity, count(*) AS n_events, count(automated) AS n_known, count_if(automated) AS n_automated,
       CASE WHEN count(automated) > 0 THEN count_if(automated) / count(automated) END AS automation_rate
FROM log GROUP BY activity
"""

RESOURCE_WORKLOAD_SQL = LOG_SQL + """
SELECT resource, count(*) AS n_events, count(DISTINCT activity) AS n_activities,
       count(DISTINCT case_id) AS n_cases, count(DISTINCT case_id) / any_value(ncases.c) AS case_share,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM log, ncases WHERE resource IS NOT NULL GROUP BY resource
"""

HANDOVER_NETWORK_SQL = LOG_SQL + """
SELECT resource AS from_resource, next_res AS to_resource, count(*) AS n_handovers,
       count(DISTINCT case_id) AS n_cases
FROM ordered WHERE resource IS NOT NULL AND next_res IS NOT NULL AND resource <> next_res
GROUP BY resource, next_res
"""

DIRECTLY_FOLLOWS_GRAPH_SQL = LOG_SQL + """
SELECT activity AS source, next_act AS target, count(*) AS n_transitions, count(DISTINCT case_id) AS n_cases,
       avg((epoch_us(next_ts) - epoch_us(event_ts)) / 1e6 / 3600) AS mean_hours
FROM ordered WHERE next_act IS NOT NULL GROUP BY activity, next_act
"""

_TRACES_SQL = """,
traces AS (SELECT case_id, list(activity ORDER BY event_ts, event_id) AS trace FROM log GROUP BY case_id)
"""

VARIANT_ANALYSIS_SQL = LOG_SQL + _TRACES_SQL + """,
v AS (SELECT trace AS variant, count(*) AS n_cases FROM traces GROUP BY trace)
SELECT variant, n_cases, n_cases / (SELECT c FROM ncases) AS case_share, CAST(len(variant) AS INTEGER) AS n_steps,
       CAST(row_number() OVER (ORDER BY n_cases DESC, variant ASC) AS INTEGER) AS variant_rank
FROM v
"""

CONFORMANCE_CHECK_SQL = LOG_SQL + _TRACES_SQL + r""",
rt AS (SELECT model_name, trace_id,
              list(regexp_replace(activity, '^\s+|\s+$', '', 'g') ORDER BY position) AS trace
       FROM reference_traces GROUP BY model_name, trace_id),
m AS (SELECT trace, list(DISTINCT model_name ORDER BY model_name) AS models FROM rt GROUP BY trace)
SELECT t.case_id, m.models IS NOT NULL AS conforming,
       coalesce(list_sort(m.models), CAST([] AS VARCHAR[])) AS matched_models
FROM traces t LEFT JOIN m ON t.trace = m.trace
"""

TAG_SEQUENCE_SQL = LOG_SQL + _TRACES_SQL + """
SELECT case_id,
       trace = ['Receive bill', 'Capture bill data', 'Match purchase order', 'Final review', 'Approve bill',
                'Release payment', 'Close case'] AS is_standard_path,
       coalesce(len(trace) >= 3 AND list_bool_or([trace[i:i+2] = ['Final review', 'Approve bill', 'Release payment']
                                 FOR i IN range(1, len(trace) - 1)]), false) AS has_review_approve_pay
FROM traces
"""

TAG_ACTIVITY_PRESENCE_SQL = LOG_SQL + """
SELECT case_id, coalesce(bool_or(activity = 'Request missing details'), false) AS has_details_request,
       coalesce(bool_or(team = 'Other'), false) AS other_team_involved
FROM log GROUP BY case_id
"""

TAG_CASE_ENDPOINTS_SQL = LOG_SQL + """
SELECT case_id, arg_min(activity, k) AS first_activity, arg_max(activity, k) AS last_activity,
       arg_min(activity, k) <> 'Receive bill' AS wrong_first_step, arg_max(activity, k) <> 'Close case' AS open_case
FROM ordered GROUP BY case_id
"""

TAG_REWORK_SQL = LOG_SQL + """
SELECT case_id, activity, count(*) AS occurrences FROM log GROUP BY case_id, activity HAVING count(*) >= 2
"""

TAG_DIRECTLY_FOLLOWS_SQL = LOG_SQL + """
SELECT case_id, count_if(activity = 'Final review') AS n_a,
       count_if(activity = 'Final review' AND next_act = 'Release payment') > 0 AS some_followed,
       count_if(activity = 'Final review') > 0 AND
         count_if(activity = 'Final review' AND next_act = 'Release payment') = count_if(activity = 'Final review')
         AS every_followed,
       count_if(activity = 'Final review' AND next_act = 'Release payment') = 0 AS none_followed
FROM ordered GROUP BY case_id
"""

TAG_EVENTUALLY_FOLLOWS_SQL = LOG_SQL + """,
p AS (SELECT case_id, count_if(activity = 'Approve bill') AS n_a,
             min(CASE WHEN activity = 'Approve bill' THEN k END) AS fa,
             max(CASE WHEN activity = 'Approve bill' THEN k END) AS la,
             max(CASE WHEN activity = 'Release payment' THEN k END) AS lb
      FROM ordered GROUP BY case_id)
SELECT case_id, n_a, coalesce(fa < lb, false) AS some_followed, coalesce(la < lb, false) AS every_followed,
       NOT coalesce(fa < lb, false) AS none_followed
FROM p
"""

TAG_THROUGHPUT_LIMITS_SQL = LOG_SQL + """,
p AS (SELECT case_id, (epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 1e6 / 86400 AS throughput_days,
             arg_min(CASE WHEN activity = 'Receive bill' THEN event_ts END, CASE WHEN activity = 'Receive bill' THEN k END) AS r,
             arg_min(CASE WHEN activity = 'Release payment' THEN event_ts END, CASE WHEN activity = 'Release payment' THEN k END) AS pay
      FROM ordered GROUP BY case_id)
SELECT case_id, throughput_days, throughput_days < 5 AS under_5_days,
       (epoch_us(pay) - epoch_us(r)) / 1e6 / 86400 AS receive_to_pay_days,
       (epoch_us(pay) - epoch_us(r)) / 1e6 / 86400 > 15 AS slow_payment
FROM p
"""

TAG_SLOWER_REPEAT_SQL = LOG_SQL + """,
t AS (SELECT case_id, (epoch_us(event_ts) - epoch_us(start_ts)) / 1e6 / 3600 AS h,
             row_number() OVER (PARTITION BY case_id ORDER BY event_ts, event_id) AS j
      FROM log WHERE activity = 'Check contract terms'),
p AS (SELECT case_id, max(CASE WHEN j = 1 THEN h END) AS first_hours, max(CASE WHEN j = 2 THEN h END) AS second_hours
      FROM t GROUP BY case_id HAVING count(*) >= 2)
SELECT case_id, first_hours, second_hours, second_hours > first_hours AS slower_second FROM p
"""

TAG_LARGE_UNAPPROVED_SQL = LOG_SQL + """
SELECT l.case_id, any_value(c.amount) AS amount, count_if(activity = 'Release payment') AS n_payments
FROM log l JOIN process_cases c ON l.case_id = c.case_id
WHERE c.amount > 750000
GROUP BY l.case_id
HAVING count_if(activity = 'Release payment') > 0 AND count_if(activity = 'Approve bill') = 0
"""

TAG_FOUR_EYES_SQL = LOG_SQL + """
SELECT case_id, resource, count_if(activity = 'Approve bill') AS n_approvals,
       count_if(activity = 'Release payment') AS n_payments
FROM log WHERE resource IS NOT NULL GROUP BY case_id, resource
HAVING count_if(activity = 'Approve bill') > 0 AND count_if(activity = 'Release payment') > 0
"""

TAG_UNAUTHORISED_PAYMENT_SQL = LOG_SQL + """
SELECT event_id, case_id, resource, team, event_ts FROM log
WHERE activity = 'Release payment' AND team IS NOT NULL AND team <> 'Treasury'
"""

DUE_DATE_REPORT_SQL = LOG_SQL + """,
p AS (SELECT case_id, arg_min(CASE WHEN activity = 'Release payment' THEN event_ts END,
                              CASE WHEN activity = 'Release payment' THEN k END) AS paid_ts
      FROM ordered GROUP BY case_id)
SELECT p.case_id, c.due_date, p.paid_ts,
       CASE WHEN paid_ts IS NOT NULL THEN CASE WHEN CAST(paid_ts AS DATE) <= c.due_date THEN 'paid on time' ELSE 'paid late' END
            ELSE CASE WHEN DATE '2025-01-01' > c.due_date THEN 'open overdue' ELSE 'open not due' END END AS status,
       CAST(coalesce(CAST(paid_ts AS DATE), DATE '2025-01-01') - c.due_date AS INTEGER) AS days_late
FROM p JOIN process_cases c ON p.case_id = c.case_id WHERE c.due_date IS NOT NULL
"""

EVENT_LOG_INGEST_SQL = r"""
SELECT DISTINCT ON (event_id) event_id, case_id, regexp_replace(activity, '^\s+|\s+$', '', 'g') AS activity,
       event_ts, start_ts, resource, team, event_cost, automated, source_system, loaded_ts,
       CAST(date_trunc('month', event_ts) AS DATE) AS event_month
FROM process_events WHERE activity IS NOT NULL AND event_ts IS NOT NULL
"""

TAG_SCORE_SUMMARY_SQL = LOG_SQL + """,
agg AS (SELECT case_id,
          bool_or(activity = 'Request missing details') AS details, bool_or(team = 'Other') AS other,
          count_if(activity = 'Final review') AS n_review, count_if(activity = 'Release payment') AS n_pay,
          count_if(activity = 'Approve bill') AS n_approve,
          arg_min(activity, k) AS first_act, arg_max(activity, k) AS last_act,
          bool_or(activity = 'Final review' AND next_act = 'Release payment') AS review_to_pay,
          arg_min(CASE WHEN activity = 'Receive bill' THEN event_ts END, CASE WHEN activity = 'Receive bill' THEN k END) AS recv,
          arg_min(CASE WHEN activity = 'Release payment' THEN event_ts END, CASE WHEN activity = 'Release payment' THEN k END) AS pay,
          bool_or(activity = 'Release payment' AND team IS NOT NULL AND team <> 'Treasury') AS unauth
        FROM ordered GROUP BY case_id),
terms AS (SELECT case_id, max(CASE WHEN j = 1 THEN h END) AS t1, max(CASE WHEN j = 2 THEN h END) AS t2 FROM (
            SELECT case_id, (epoch_us(event_ts) - epoch_us(start_ts)) / 1e6 / 3600 AS h,
                   row_number() OVER (PARTITION BY case_id ORDER BY event_ts, event_id) AS j
            FROM log WHERE activity = 'Check contract terms') GROUP BY case_id),
oneuser AS (SELECT DISTINCT case_id FROM log WHERE resource IS NOT NULL GROUP BY case_id, resource
            HAVING bool_or(activity = 'Approve bill') AND bool_or(activity = 'Release payment')),
flags AS (
  SELECT a.case_id, [x FOR x IN [
     CASE WHEN details THEN 'Details requested' END,
     CASE WHEN other THEN 'Other team involved' END,
     CASE WHEN n_review >= 2 THEN 'Repeated final review' END,
     CASE WHEN n_pay >= 2 THEN 'Repeated payment' END,
     CASE WHEN first_act <> 'Receive bill' THEN 'Wrong first step' END,
     CASE WHEN last_act <> 'Close case' THEN 'Open case' END,
     CASE WHEN n_pay > 0 AND n_approve = 0 THEN 'Paid without approval' END,
     CASE WHEN review_to_pay THEN 'Review straight to payment' END,
     CASE WHEN (epoch_us(pay) - epoch_us(recv)) / 1e6 / 86400 > 15 THEN 'Slow payment' END,
     CASE WHEN t.t2 > t.t1 THEN 'Slower second terms check' END,
     CASE WHEN c.amount > 750000 AND n_pay > 0 AND n_approve = 0 THEN 'Large bill paid unapproved' END,
     CASE WHEN o.case_id IS NOT NULL THEN 'Approved and paid by one user' END,
     CASE WHEN unauth THEN 'Payment by unauthorised team' END] IF x IS NOT NULL] AS tags
  FROM agg a LEFT JOIN terms t ON a.case_id = t.case_id LEFT JOIN oneuser o ON a.case_id = o.case_id
       LEFT JOIN process_cases c ON a.case_id = c.case_id),
counts AS (SELECT tag, count(*) AS n FROM (SELECT unnest(tags) AS tag FROM flags) GROUP BY tag)
SELECT cat.tag_type, cat.tag, cat.tag_score, coalesce(n, 0) AS n_cases,
       coalesce(n, 0) / (SELECT c FROM ncases) AS case_share, CAST(coalesce(n, 0) * cat.tag_score AS BIGINT) AS total_score
FROM (SELECT DISTINCT ON (tag) * FROM tag_catalog) cat LEFT JOIN counts ON cat.tag = counts.tag
"""

PERIOD_COMPARISON_SQL = LOG_SQL + """,
pc AS (SELECT case_id, year(min(event_ts)) AS y, count(*) AS n_events,
              (epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 1e6 / 86400 AS tp, sum(event_cost) AS cost
       FROM log GROUP BY case_id),
rw AS (SELECT case_id, max(c) AS mx FROM (SELECT case_id, activity, count(*) AS c FROM log GROUP BY ALL) GROUP BY case_id),
j AS (SELECT pc.*, rw.mx FROM pc JOIN rw USING (case_id) WHERE y IN (2023, 2024)),
by_year AS (SELECT y, CAST(count(*) AS DOUBLE) AS n_cases, avg(n_events) AS mean_events_per_case,
                   avg(tp) AS mean_throughput_days, quantile_cont(tp, 0.5) AS median_throughput_days,
                   avg(CASE WHEN mx >= 2 THEN 1.0 ELSE 0.0 END) AS rework_share, avg(cost) AS mean_case_cost
            FROM j GROUP BY y),
long AS (UNPIVOT by_year ON n_cases, mean_events_per_case, mean_throughput_days, median_throughput_days,
                           rework_share, mean_case_cost INTO NAME measure VALUE v),
m AS (SELECT unnest(['n_cases', 'mean_events_per_case', 'mean_throughput_days', 'median_throughput_days',
                     'rework_share', 'mean_case_cost']) AS measure)
SELECT m.measure, max(CASE WHEN y = 2023 THEN v END) AS value_2023, max(CASE WHEN y = 2024 THEN v END) AS value_2024,
       max(CASE WHEN y = 2024 THEN v END) - max(CASE WHEN y = 2023 THEN v END) AS difference
FROM m LEFT JOIN long ON m.measure = long.measure GROUP BY m.measure
"""

CASE_TAG_LIST_SQL = LOG_SQL + """,
agg AS (SELECT case_id,
          bool_or(activity = 'Request missing details') AS details, bool_or(team = 'Other') AS other,
          count_if(activity = 'Final review') AS n_review, count_if(activity = 'Release payment') AS n_pay,
          count_if(activity = 'Approve bill') AS n_approve,
          arg_min(activity, k) AS first_act, arg_max(activity, k) AS last_act,
          bool_or(activity = 'Final review' AND next_act = 'Release payment') AS review_to_pay,
          arg_min(CASE WHEN activity = 'Receive bill' THEN event_ts END, CASE WHEN activity = 'Receive bill' THEN k END) AS recv,
          arg_min(CASE WHEN activity = 'Release payment' THEN event_ts END, CASE WHEN activity = 'Release payment' THEN k END) AS pay,
          bool_or(activity = 'Release payment' AND team IS NOT NULL AND team <> 'Treasury') AS unauth
        FROM ordered GROUP BY case_id),
terms AS (SELECT case_id, max(CASE WHEN j = 1 THEN h END) AS t1, max(CASE WHEN j = 2 THEN h END) AS t2 FROM (
            SELECT case_id, (epoch_us(event_ts) - epoch_us(start_ts)) / 1e6 / 3600 AS h,
                   row_number() OVER (PARTITION BY case_id ORDER BY event_ts, event_id) AS j
            FROM log WHERE activity = 'Check contract terms') GROUP BY case_id),
oneuser AS (SELECT DISTINCT case_id FROM log WHERE resource IS NOT NULL GROUP BY case_id, resource
            HAVING bool_or(activity = 'Approve bill') AND bool_or(activity = 'Release payment')),
flags AS (
  SELECT a.case_id, [x FOR x IN [
     CASE WHEN details THEN 'Details requested' END,
     CASE WHEN other THEN 'Other team involved' END,
     CASE WHEN n_review >= 2 THEN 'Repeated final review' END,
     CASE WHEN n_pay >= 2 THEN 'Repeated payment' END,
     CASE WHEN first_act <> 'Receive bill' THEN 'Wrong first step' END,
     CASE WHEN last_act <> 'Close case' THEN 'Open case' END,
     CASE WHEN n_pay > 0 AND n_approve = 0 THEN 'Paid without approval' END,
     CASE WHEN review_to_pay THEN 'Review straight to payment' END,
     CASE WHEN (epoch_us(pay) - epoch_us(recv)) / 1e6 / 86400 > 15 THEN 'Slow payment' END,
     CASE WHEN t.t2 > t.t1 THEN 'Slower second terms check' END,
     CASE WHEN c.amount > 750000 AND n_pay > 0 AND n_approve = 0 THEN 'Large bill paid unapproved' END,
     CASE WHEN o.case_id IS NOT NULL THEN 'Approved and paid by one user' END,
     CASE WHEN unauth THEN 'Payment by unauthorised team' END] IF x IS NOT NULL] AS tags
  FROM agg a LEFT JOIN terms t ON a.case_id = t.case_id LEFT JOIN oneuser o ON a.case_id = o.case_id
       LEFT JOIN process_cases c ON a.case_id = c.case_id)
SELECT case_id, tags FROM flags
"""
