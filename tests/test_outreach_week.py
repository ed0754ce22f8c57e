"""Outreach runs on successive days: nobody is batched twice, and failed contacts stay eligible."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cairnflow.operators import outreach as o
from cairnflow.plans.outreach_week import outreach_week, run_day
from cairnflow.settings import AS_OF_DATE, reps_frame
from cairnflow.sinks.run_store import RunStore
from cairnflow.sources.tables import Tables

DAYS = [AS_OF_DATE, AS_OF_DATE + dt.timedelta(days=1)]


def fails_for_some(requests):
    """A writer whose answer is cut short for people without a title."""
    return requests.where("title != ''").transform(o.template_writer).unionByName(
        requests.where("title = ''").select("record_id", F.array(F.struct(F.lit("text").alias("type"), F.lit("{").alias("text"))).alias("content")))


def test_days_build_on_each_other(spark, sf01, scratch_dir):
    t, store, reps = Tables(spark, sf01), RunStore(spark, scratch_dir), reps_frame(spark)
    people = t.people.withColumn("job_title", F.when(F.crc32(F.col("record_id").cast("binary")) % 4 > 0, F.col("job_title")))
    messages = outreach_week(store, people, t.companies, reps, DAYS, lambda day: fails_for_some if day == DAYS[0] else o.template_writer).collect()
    assert messages and all(m.subject and m.body and m.recipient for m in messages)
    per_person = {}
    for m in messages:
        per_person.setdefault(m.record_id, []).append((m.run_date, m.draft_key))
    assert all(sorted(k for _, k in got) == sorted(o.DRAFT_KEYS) and len({d for d, _ in got}) == 1 for got in per_person.values())
    # the first day chooses like a single batch; those who failed are reported and come up again
    first = o.segment_batch(o.enrich_candidates(o.rep_candidates(people, reps), people, t.companies)).collect()
    failed = {r.record_id for r in store.appended("failures").where(F.col("run_date") == DAYS[0]).collect()}
    assert failed == {r.record_id for r in first if not r.title} and failed
    places = {r.record_id: r.batch_pos for r in first}
    assert {m.record_id: m.batch_pos for m in messages if m.run_date == DAYS[0]} == {k: v for k, v in places.items() if k not in failed}
    assert failed & {m.record_id for m in messages if m.run_date == DAYS[1]}
    due = {m.draft_key: m.due_at.date() for m in messages if m.run_date == DAYS[1]}
    assert due == {"email_1": DAYS[1], "email_2": DAYS[1] + dt.timedelta(days=3), "left_vm": DAYS[1] + dt.timedelta(days=4)}
    assert not run_day(store, people, t.companies, reps, DAYS[1])
    assert store.appended("path_changes").count() == len(per_person)
