"""Tag rules on hand-written traces (made up for the test): ABC, ACB, ABAB, ABA, B and tied times."""

import datetime as dt

import pytest

from quarry.plans import process as pm

T0 = dt.datetime(2024, 1, 1)


def _log(spark, traces):
    rows, eid = [], 0
    for case, steps in traces.items():
        for i, step in enumerate(steps):
            act, offset_h = step if isinstance(step, tuple) else (step, i)
            eid += 1
            rows.append((eid, case, act, T0 + dt.timedelta(hours=offset_h), None, f"r{eid % 2}", "AP", 1.0, True, "s", T0))
    df = spark.createDataFrame(rows, pm.PROCESS_EVENTS_SCHEMA)
    return pm.event_log(df)


A, B, C = pm.APPROVE, pm.PAY, pm.REVIEW


@pytest.fixture(scope="module")
def log(spark):
    return _log(spark, {
        "abc": [C, A, B],
        "acb": [C, B, A],
        "abab": [A, B, A, B],
        "aba": [A, B, A],
        "b": [B],
        # equal timestamps fall back to event_id order: A (first id) then B
        "tied": [(A, 0), (B, 0)],
    })


def test_directly_follows_truth_table(log):
    got = {r.case_id: (r.n_a, r.some_followed, r.every_followed, r.none_followed)
           for r in pm.tag_directly_follows_of(log, A, B).collect()}
    assert got == {"abc": (1, True, True, False), "acb": (1, False, False, True), "abab": (2, True, True, False),
                   "aba": (2, True, False, False), "b": (0, False, False, True), "tied": (1, True, True, False)}


def test_eventually_follows_truth_table(log):
    got = {r.case_id: (r.some_followed, r.every_followed, r.none_followed)
           for r in pm.tag_eventually_follows_of(log, A, B).collect()}
    assert got == {"abc": (True, True, False), "acb": (False, False, True), "abab": (True, True, False),
                   "aba": (True, False, False), "b": (False, False, True), "tied": (True, True, False)}


def test_rework_and_sequence(log):
    rework = {(r.case_id, r.activity): r.occurrences for r in pm.tag_rework_of(log).collect()}
    assert rework == {("abab", A): 2, ("abab", B): 2, ("aba", A): 2}
    seq = {r.case_id: r.has_review_approve_pay for r in pm.tag_sequence_of(log, [C, A, B]).collect()}
    assert seq["abc"] and not seq["acb"] and not seq["b"]


def test_variants_rank_and_share(log):
    v = {tuple(r.variant): r for r in pm.variants_of(log).collect()}
    assert sorted(r.variant_rank for r in v.values()) == list(range(1, 7))
    assert abs(sum(r.case_share for r in v.values()) - 1.0) < 1e-12


def test_endpoints_and_handover(spark):
    log = _log(spark, {"c1": [pm.RECEIVE, A, pm.CLOSE], "c2": [A, B]})
    ends = {r.case_id: (r.wrong_first_step, r.open_case) for r in pm.tag_case_endpoints_of(log).collect()}
    assert ends == {"c1": (False, False), "c2": (True, True)}
    edges = pm.directly_follows_of(log).collect()
    assert sum(r.n_transitions for r in edges) == log.count() - 2
