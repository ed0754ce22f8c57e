from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cairnflow.jobs import outreach as jobs
from cairnflow.operators import outreach as o
from cairnflow.settings import DEFAULT_REPS, reps_frame
from cairnflow.sources.tables import Tables
from tests.oracle import assert_same


def test_segment_batch_greedy_example(spark):
    segs = ["B", "A", "A", "C", "B", "A", "C"]
    enriched = spark.createDataFrame([("r", f"p{i+1}", i + 1, s, "x") for i, s in enumerate(segs)],
                                     "rep string, record_id string, pos bigint, vertical string, size string")
    got = o.segment_batch(enriched, 6).orderBy("batch_pos").collect()
    assert [r.pos for r in got] == [2, 3, 6, 1, 5, 4]


def _greedy_model(people, companies, window=400, batch=25):
    by_id = {c["company_id"]: c for c in companies}
    out = {}
    for rep in DEFAULT_REPS:
        cands = [p for p in people if p["prospect_path"] == "Never Contacted" and p["contact_owner"] in rep.owner_names
                 and p["suppression"] != "Unsubscribed"]
        cands.sort(key=lambda p: (p["created_at"] is None, p["created_at"] or 0, p["record_id"]))
        cands = cands[:window]
        rows = []
        for pos, p in enumerate(cands, start=1):
            if not (p["email"] or "").strip() or not (p["company_id"] or "").strip():
                continue
            c = by_id.get(p["company_id"])
            rows.append((pos, p["record_id"], (c["vertical"], c["employee_range"]) if c else (None, None)))
        order = []
        seen = []
        for _, _, seg in rows:
            if seg not in seen:
                seen.append(seg)
        # greedy: largest segment first, ties by first appearance
        sizes = {s: sum(1 for r in rows if r[2] == s) for s in seen}
        for s in sorted(seen, key=lambda s: (-sizes[s], seen.index(s))):
            order += [r[1] for r in rows if r[2] == s]
        out[rep.rep] = order[:batch]
    return out


def test_batch_matches_greedy_model(spark, sf01):
    t = Tables(spark, sf01)
    people = [r.asDict() for r in t.people.collect()]
    companies = [r.asDict() for r in t.companies.collect()]
    want = _greedy_model(people, companies)
    got = {}
    for r in jobs.segment_batch(spark, sf01).orderBy("rep", "batch_pos").collect():
        got.setdefault(r.rep, []).append(r.record_id)
    assert got == {k: v for k, v in want.items() if v}


def test_cadence_and_parse(spark, sf001):
    batch = jobs._batch(spark, Tables(spark, sf001))
    tasks = o.expand_cadence(batch)
    n = batch.count()
    assert tasks.count() == 4 * n
    assert tasks.select("task_id").distinct().count() == 4 * n
    assert set(tasks.select(F.hour("due_at")).distinct().collect()[0]) == {17}
    again = o.expand_cadence(batch).select("task_id").exceptAll(tasks.select("task_id"))
    assert again.count() == 0
    # made-up model responses for the test: one fenced, one broken, one missing a key
    responses = spark.createDataFrame([
        ("p1", [("text", "```json\n{\"email_1\": {\"subject\": \"s1\", \"body\": \"b1\"}, "),
                ("text", "\"email_2\": {\"subject\": \"s2\", \"body\": \"b2\"}, "
                         "\"left_vm\": {\"subject\": \"s3\", \"body\": \"b3\"}}\n```")]),
        ("p2", [("text", "{not json")]),
        ("p3", [("text", "{\"email_1\": {\"subject\": \"s\", \"body\": \"b\"}}")])],
        "record_id string, content array<struct<type:string,text:string>>")
    got = o.parse_draft_responses(responses).collect()
    ok = sorted((r.draft_key, r.subject) for r in got if r.record_id == "p1")
    assert ok == [("email_1", "s1"), ("email_2", "s2"), ("left_vm", "s3")]
    assert {r.record_id: r.reason for r in got if r.status == "rejected"} == {"p2": "bad_json", "p3": "missing_key"}


def test_upsert_newest_wins(spark):
    cur = spark.createDataFrame([("a", "x", dt.date(2025, 1, 1)), ("b", "y", dt.date(2025, 1, 1))],
                                "k string, v string, d date")
    upd = spark.createDataFrame([("a", "old", dt.date(2024, 1, 1)), ("a", "new", dt.date(2025, 6, 1)),
                                 ("c", "z", dt.date(2025, 2, 1))], "k string, v string, d date")
    got = {r.k: r.v for r in o.upsert_by_key(cur, upd, ["k"], "d").collect()}
    assert got == {"a": "new", "b": "y", "c": "z"}


def test_rerun_picks_new_people(spark, sf001):
    from cairnflow.plans.outreach_run import outreach_run
    t = Tables(spark, sf001)
    first = outreach_run(t.people, t.companies, reps_frame(spark))
    second = outreach_run(t.people, t.companies, reps_frame(spark), checkpoint=first.checkpoint)
    overlap = second.batch.join(first.checkpoint.withColumnRenamed("contact_record_id", "record_id"), "record_id")
    assert overlap.count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_batch_selection_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same(jobs.rep_candidates(spark, d), d, o.REP_CANDIDATES_SQL)
    assert_same(jobs.enrich_candidates(spark, d), d, o.ENRICH_CANDIDATES_SQL)
    assert_same(jobs.segment_mix(spark, d), d, o.SEGMENT_MIX_SQL)
    assert_same(jobs.segment_batch(spark, d), d, o.SEGMENT_BATCH_SQL)
    assert_same(jobs.draft_requests(spark, d), d, o.DRAFT_REQUESTS_SQL)
    assert_same(jobs.expand_cadence(spark, d), d, o.EXPAND_CADENCE_SQL)
    assert_same(jobs.owner_pool_sizes(spark, d), d, o.OWNER_POOL_SIZES_SQL)
    assert_same(jobs.upsert_by_key(spark, d), d, o.UPSERT_BY_KEY_SQL)


def test_owner_pool_sizes_hand_case(spark):
    from tests.people_rows import people_df
    people = people_df(spark, [
        dict(record_id="a", prospect_path="Never Contacted", contact_owner="R. Pike", email="a@x", company_id="c1"),
        dict(record_id="b", prospect_path="Never Contacted", contact_owner="R. Pike", email=" ", company_id="c1"),
        dict(record_id="c", prospect_path="Never Contacted", contact_owner="R. Pike", suppression="Unsubscribed",
             email="c@x", company_id="c1"),
        dict(record_id="d", prospect_path="Never Contacted", contact_owner="Rowan Pike", email="d@x"),
        dict(record_id="e", prospect_path="Lead", contact_owner="Rowan Pike", email="e@x", company_id="c1"),
        dict(record_id="f", prospect_path="Never Contacted", contact_owner=None, email="f@x", company_id="c1")])
    got = {r.contact_owner: (r.rep, r.never_contacted, r.eligible, r.with_email, r.with_company)
           for r in o.owner_pool_sizes(people, reps_frame(spark)).collect()}
    assert got == {"R. Pike": ("pike", 3, 2, 1, 1), "Rowan Pike": ("pike", 1, 1, 1, 0), None: (None, 1, 1, 1, 1)}
