"""Keyed merges, drafts and ratios on rows where a careless version loses data."""

from __future__ import annotations

import datetime as dt
from cairnflow.operators.drafts import resolve_task_drafts
from cairnflow.operators.outreach import upsert_by_key


def test_older_and_undated_updates_lose(spark):
    day = lambda y: dt.date(y, 1, 1)
    schema = "k string, v string, d date"
    current = spark.createDataFrame([("a", "old", day(2025)), ("b", "old", day(2025)), ("c", "old", day(2025)), ("d", "kept", None)], schema)
    updates = spark.createDataFrame([("a", "stale", day(2024)), ("b", "undated", None), ("c", "new", day(2025)), ("e", "undated", None)], schema)
    got = {r.k: r.v for r in upsert_by_key(current, updates, ["k"], "d").collect()}
    assert got == {"a": "old", "b": "old", "c": "new", "d": "kept", "e": "undated"}


def test_each_draft_field_is_filled_by_itself(spark):
    # Invented messages and people.
    requests = spark.createDataFrame([("t1", "r", "edited", None), ("t2", "r", None, None), ("t3", "r", "s", "b"), ("t4", "r", "s", "b"), ("t5", "r", "s", "b")],
                                     "task_id string, rep string, subject string, body string")
    drafts = spark.createDataFrame([("t1", "p1", "draft", "text", dt.datetime(2025, 1, 1)), ("t1", "p1", "undated", "undated", None)],
                                   "task_id string, contact_record_id string, subject string, body string, created_at timestamp")
    tasks = spark.createDataFrame([("t3", [("people", "p2")]), ("t4", []), ("t5", [("people", "p1")])],
                                  "task_id string, linked_records array<struct<object:string,record_id:string>>")
    people = spark.createDataFrame([("p1", "a@x.example"), ("p2", " ")], "record_id string, email string")
    got = {r.task_id: (r.subject, r.body, r.status) for r in resolve_task_drafts(requests, drafts, tasks, people).collect()}
    assert got == {"t1": ("edited", "text", "ok"), "t2": (None, None, "no_draft"), "t3": ("s", "b", "no_email"),
                   "t4": ("s", "b", "no_link"), "t5": ("s", "b", "ok")}
