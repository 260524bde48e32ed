import pytest

from quarry.plans import process as pm
from tests.oracle import assert_same

CASES = [
    (pm.case_summary, pm.CASE_SUMMARY_SQL, ["case_id"]),
    (pm.activity_summary, pm.ACTIVITY_SUMMARY_SQL, ["activity"]),
    (pm.case_rework_cost, pm.CASE_REWORK_COST_SQL, ["activity"]),
    (pm.automation_rate, pm.AUTOMATION_RATE_SQL, ["activity"]),
    (pm.resource_workload, pm.RESOURCE_WORKLOAD_SQL, ["resource"]),
    (pm.handover_network, pm.HANDOVER_NETWORK_SQL, ["from_resource", "to_resource"]),
    (pm.directly_follows_graph, pm.DIRECTLY_FOLLOWS_GRAPH_SQL, ["source", "target"]),
    (pm.variant_analysis, pm.VARIANT_ANALYSIS_SQL, ["variant"]),
    (pm.conformance_check, pm.CONFORMANCE_CHECK_SQL, ["case_id"]),
    (pm.tag_sequence, pm.TAG_SEQUENCE_SQL, ["case_id"]),
    (pm.tag_activity_presence, pm.TAG_ACTIVITY_PRESENCE_SQL, ["case_id"]),
    (pm.tag_case_endpoints, pm.TAG_CASE_ENDPOINTS_SQL, ["case_id"]),
    (pm.tag_rework, pm.TAG_REWORK_SQL, ["case_id", "activity"]),
    (pm.tag_directly_follows, pm.TAG_DIRECTLY_FOLLOWS_SQL, ["case_id"]),
    (pm.tag_eventually_follows, pm.TAG_EVENTUALLY_FOLLOWS_SQL, ["case_id"]),
    (pm.tag_throughput_limits, pm.TAG_THROUGHPUT_LIMITS_SQL, ["case_id"]),
    (pm.tag_slower_repeat, pm.TAG_SLOWER_REPEAT_SQL, ["case_id"]),
    (pm.tag_large_unapproved, pm.TAG_LARGE_UNAPPROVED_SQL, ["case_id"]),
    (pm.tag_four_eyes, pm.TAG_FOUR_EYES_SQL, ["case_id", "resource"]),
    (pm.tag_unauthorised_payment, pm.TAG_UNAUTHORISED_PAYMENT_SQL, ["event_id"]),
    (pm.tag_score_summary, pm.TAG_SCORE_SUMMARY_SQL, ["tag"]),
    (pm.due_date_report, pm.DUE_DATE_REPORT_SQL, ["case_id"]),
    (pm.event_log_ingest, pm.EVENT_LOG_INGEST_SQL, ["event_id"]),
    (pm.period_comparison, pm.PERIOD_COMPARISON_SQL, ["measure"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql, key):
    assert_same(job(spark, sf001), sql, sf001, key)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql, key):
    assert_same(job(spark, odd), sql, odd, key)


def test_case_tag_list_matches_sql(spark, sf001):
    assert_same(pm.case_tag_list(spark, sf001), pm.CASE_TAG_LIST_SQL, sf001, ["case_id"])


@pytest.mark.parametrize("job,sql,key", [CASES[0], CASES[1], CASES[14]], ids=["case_summary", "activity_summary", "tag_throughput_limits"])
def test_durations_do_not_depend_on_session_time_zone(spark, sf001, job, sql, key):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(job(spark, sf001), sql, sf001, key)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
