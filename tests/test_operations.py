from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cairnflow.jobs import operations as jobs
from cairnflow.operators import health, registry, tasks
from cairnflow.settings import reps_frame
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_operations_match_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same(jobs.shape_tasks(spark, d), d, tasks.SHAPE_TASKS_SQL)
    assert_same(jobs.task_queue(spark, d), d, tasks.TASK_QUEUE_SQL)
    assert_same(jobs.task_queue_counts(spark, d), d, tasks.TASK_QUEUE_COUNTS_SQL)
    assert_same(jobs.task_context(spark, d), d, tasks.TASK_CONTEXT_SQL)
    assert_same(jobs.rep_task_board(spark, d), d, tasks.REP_TASK_BOARD_SQL)
    assert_same(jobs.outcome_options(spark, d), d, tasks.OUTCOME_OPTIONS_SQL)
    assert_same(jobs.webhook_health(spark, d), d, health.WEBHOOK_HEALTH_SQL)
    assert_same(jobs.recent_webhook_events(spark, d), d, health.RECENT_WEBHOOK_EVENTS_SQL)
    assert_same(jobs.rotation_summary(spark, d), d, health.ROTATION_SUMMARY_SQL)
    assert_same(jobs.review_backlog(spark, d), d, health.REVIEW_BACKLOG_SQL)
    assert_same(jobs.redact_logs(spark, d), d, health.REDACT_LOGS_SQL)
    assert_same(jobs.registry_listing(spark, d), d, registry.REGISTRY_LISTING_SQL)
    assert_same(jobs.webhook_daily_status(spark, d), d, health.WEBHOOK_DAILY_STATUS_SQL)
    assert_same(jobs.rotation_history(spark, d), d, health.ROTATION_HISTORY_SQL)


def _tasks(spark, rows):
    from cairnflow.schemas import TASKS
    full = []
    for r in rows:
        d = {f.name: None for f in TASKS.fields}
        d.update(r)
        full.append(tuple(d[f.name] for f in TASKS.fields))
    return spark.createDataFrame(full, TASKS)


def test_task_shapes(spark):
    m = "m-4f1a90c2"
    rows = [dict(task_id="t1", content_plaintext="Email 1/3 · Acme: Sam", assignees=[m, m],
                 deadline_at="2025-12-31T23:30:00-05:00"),
            dict(task_id="t2", content_plaintext="Left a VM · Acme: Sam", assignees=[m],
                 deadline_at="2026-01-01T17:00:00.000000000Z",
                 linked_records=[{"object": "deals", "record_id": "d"}, {"object": "people-object-id", "record_id": "p2"}]),
            dict(task_id="t3", content="  Callback Sam", assignees=[m], deadline_at="soon"),
            dict(task_id="t4", content_plaintext="x", assignees=[m], is_completed=True),
            dict(task_id="t5", content_plaintext="", content=None, assignees=["m-other"]),
            dict(task_id="t6", content_plaintext="Call · : x", assignees=[m], deadline_at="2026-02-30")]
    got = {r.task_id: r for r in tasks.shape_tasks(_tasks(spark, rows), reps_frame(spark)).collect()}
    assert set(got) == {"t1", "t2", "t3", "t6"}
    assert (got["t1"].task_type, got["t1"].company, got["t1"].due_bucket) == ("email", "Acme", "overdue")
    assert (got["t2"].task_type, got["t2"].company, got["t2"].due_bucket) == ("followup", "Acme", "today")
    assert got["t2"].person_id == "p2"
    assert (got["t3"].task_type, got["t3"].company, got["t3"].due_bucket) == ("call", None, "none")
    assert got["t6"].company is None and got["t6"].due_bucket == "none"


def test_task_context_cards(spark, sf001):
    from cairnflow.sources.tables import Tables
    t = Tables(spark, sf001)
    person = t.people.first()
    queue = spark.createDataFrame([("pike", "t1", person.record_id, 1), ("pike", "t2", None, 2),
                                   ("pike", "t3", "ghost", 3)],
                                  "rep string, task_id string, person_id string, queue_rank bigint")
    long = "x" * 450
    notes = spark.createDataFrame(
        [(f"n{i}", person.record_id, "t", c, dt.datetime(2025, 1, 1 + i)) for i, c in
         enumerate(["old", "  mid  ", None, long])],
        "note_id string, record_id string, title string, content string, created_at timestamp")
    got = {r.task_id: r for r in tasks.task_context(queue, t.people, t.companies, notes).collect()}
    assert got["t1"].available and got["t1"].error is None
    assert got["t1"].notes == ["x" * 400 + "...", "", "mid"]
    assert got["t2"].available is False and got["t2"].notes is None
    assert got["t3"].available and got["t3"].error == "person_not_found" and got["t3"].full_name is None


def test_redaction_leaves_no_secret(spark):
    # made-up credentials for the test
    logs = spark.createDataFrame(
        [(1, "key sk-ant-api03-AbC_d-1 and BEARER abc.def= end"), (2, "md_short md_0123456789abcdefXYZ"),
         (3, None), (4, "SK-ANT-Ω9x")], "event_id bigint, detail string")
    got = {r.event_id: r.detail for r in health.redact_logs(logs).collect()}
    assert got == {1: "key [REDACTED] and [REDACTED] end", 2: "md_short [REDACTED]", 3: "", 4: "[REDACTED]"}


def test_health_seven_day_edge(spark):
    log = spark.createDataFrame(
        [(1, "sequencer", "ignored", dt.datetime(2025, 12, 25, tzinfo=dt.timezone.utc))],
        "event_id bigint, source string, status string, received_at timestamp")
    got = {r.source: r for r in health.webhook_health(log, spark).collect()}
    assert got["sequencer"].events_total == 1 and got["sequencer"].events_7d == 0
    assert got["sequencer"].last_ok_at is None
    assert got["call_outcomes"].events_total == 0 and got["call_outcomes"].last_event_at is None


def test_complete_tasks(spark):
    t = _tasks(spark, [dict(task_id="a", is_completed=None), dict(task_id="b", is_completed=True),
                       dict(task_id="c", is_completed=False)])
    comp = spark.createDataFrame([("a",), ("a",), ("b",), ("zzz",)], "task_id string")
    got = {r.task_id: (r.is_completed, r.completed_now) for r in tasks.complete_tasks(t, comp).collect()}
    assert got == {"a": (True, True), "b": (True, False), "c": (False, False)}


def test_webhook_redeliveries_match_sql(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        assert_same(jobs.webhook_redeliveries(spark, d), d, health.WEBHOOK_REDELIVERIES_SQL)


def test_webhook_redeliveries_brute_force(spark):
    t0 = dt.datetime(2025, 7, 1, 12, 0, 0)
    rows = [  # (event_id, seconds after t0, route, content_type, query_form, body); bodies made up for the test
        (1, 0, "tag", "form", None, "contact[email]=a@x"),
        (2, 30, "tag", "form", None, "contact[email]=a@x"),            # redelivery of 1
        (3, 90, "tag", "form", None, "contact[email]=a@x"),            # second redelivery of 1
        (4, 5, "form", "form", "form=A", "email=b@x"),
        (5, 6, "form", "form", "form=B", "email=b@x"),                 # other form: not a repeat
        (6, 7, "sequencer", "form", None, "contact[email]=a@x"),       # other route: not a repeat
        (7, 8, "call", None, None, "{}"),
        (8, 9, "call", None, None, "{}"),                              # NULL content type on both: a repeat
        (9, 10, "form", "form", None, "   "),
        (10, 11, "form", "form", None, "   "),                         # blank bodies never count
        (11, 12, "form", None, None, None),
        (12, 12, "form", None, None, None),
        (14, 20, "call", "json", None, '{"a":1}'),
        (13, 20, "call", "json", None, '{"a":1}'),                     # same instant: lower id is first
    ]
    env = spark.createDataFrame(
        [(e, t0 + dt.timedelta(seconds=s), r, c, q, b) for e, s, r, c, q, b in rows],
        "event_id bigint, received_at timestamp, route string, content_type string, query_form string, body string")
    got = {r.event_id: (r.first_event_id, r.delay_seconds, r.deliveries)
           for r in health.webhook_redeliveries(env).collect()}
    expected = {}
    live = [r for r in rows if r[5] is not None and r[5].strip()]
    for e, s, r, c, q, b in live:
        same = sorted((s2, e2) for e2, s2, r2, c2, q2, b2 in live if (r2, c2, q2, b2) == (r, c, q, b))
        if len(same) > 1 and same[0][1] != e:
            expected[e] = (same[0][1], float(s - same[0][0]), len(same))
    assert got == expected
    assert set(got) == {2, 3, 8, 14}


def test_daily_status_merges_spellings_and_splits_days(spark):
    rows = [("Marketing_Tags", "ok", dt.datetime(2025, 12, 30, 23, 59, 59)),
            (" marketing_tags", "error", dt.datetime(2025, 12, 30, 0, 0, 0)),
            ("marketing_tags", None, dt.datetime(2025, 12, 31, 0, 0, 0)),
            ("form_fill", "retry", dt.datetime(2025, 12, 31, 12, 0, 0))]
    log = spark.createDataFrame(rows, "source string, status string, received_at timestamp")
    got = {(r.source, str(r.day)): (r.events, r.ok, r.ignored, r.errors, r.no_status)
           for r in health.webhook_daily_status(log).collect()}
    assert got == {("marketing_tags", "2025-12-30"): (2, 1, 0, 1, 0),
                   ("marketing_tags", "2025-12-31"): (1, 0, 0, 0, 1),
                   ("form_fill", "2025-12-31"): (1, 0, 0, 0, 0)}


def test_rotation_history_counts_reruns(spark):
    d = dt.date(2025, 12, 31)
    rows = [("a", "sequencer", "push", d), ("a", "sequencer", "push", d), ("b", "sequencer", "push", d),
            ("a", "marketing", "evict", d), ("a", "sequencer", "push", dt.date(2025, 12, 30))]
    log = spark.createDataFrame([(*r, dt.datetime(2025, 12, 31)) for r in rows],
                                "record_id string, channel string, action string, run_date date, created_at timestamp")
    got = {(str(r.run_date), r.channel, r.action): (r.logged_rows, r.people, r.repeats)
           for r in health.rotation_history(log).collect()}
    assert got == {("2025-12-31", "sequencer", "push"): (3, 2, 1), ("2025-12-31", "marketing", "evict"): (1, 1, 0),
                   ("2025-12-30", "sequencer", "push"): (1, 1, 0)}
