from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cairnflow.jobs import rotation as jobs
from cairnflow.operators import rotation as rot
from cairnflow.plans import daily_rotation as plan_mod
from cairnflow.settings import RUN_DATE, ChannelSettings
from cairnflow.sinks.run_store import RunStore
from cairnflow.sources.tables import Tables
from tests.oracle import assert_same
from tests.people_rows import empty_log, people_df


def _headroom(spark, marketing, sequencer):
    return spark.createDataFrame([("marketing", 0, 0, marketing), ("sequencer", 0, 0, sequencer)],
                                 "channel string, capacity bigint, active bigint, headroom bigint")


def _entries(spark, rows):
    return spark.createDataFrame(
        [(f"e{i}", "intake", pid, dt.datetime(2025, 6, 1) + dt.timedelta(hours=i)) for i, pid in enumerate(rows)],
        "entry_id string, list_slug string, parent_record_id string, created_at timestamp")


def test_triage_first_match_wins(spark):
    people = people_df(spark, [
        dict(record_id="a", email="a@x", active_cold_outreach_contact=True, do_not_migrate=True),
        dict(record_id="b", email="b@x", do_not_migrate=True),
        dict(record_id="c", email=" "),
        dict(record_id="d", email="d@x"),
        dict(record_id="e", email="e@x")])
    got = {r.record_id: r.disposition for r in
           rot.triage_intake(_entries(spark, ["a", "b", "c", "d", "e", "ghost"]), people, _headroom(spark, 0, 1)).collect()}
    assert got == {"a": "drop", "b": "hold_suppressed", "c": "hold_no_email", "d": "push", "e": "defer"}
    assert rot.triage_intake(_entries(spark, ["d"]), people, _headroom(spark, 5, 0)).count() == 0


def test_sequencer_push_set_underfills(spark):
    people = people_df(spark, [dict(record_id=x, email=f"{x}@x", prospect_path="Never Contacted") for x in "abc"])
    h = _headroom(spark, 0, 3)
    triage = rot.triage_intake(_entries(spark, ["a"]), people, h)
    got = rot.sequencer_push_set(people, empty_log(spark), h, triage, RUN_DATE).orderBy("push_rank").collect()
    assert [(r.record_id, r.source, r.push_rank) for r in got] == [("a", "intake", 1), ("b", "pool", 2)]


def test_pool_excludes_suppressed_by_default(spark):
    people = people_df(spark, [dict(record_id="old", prospect_path="Never Contacted", suppression="Unsubscribed"),
                               dict(record_id="new", prospect_path="Never Contacted")])
    h = _headroom(spark, 1, 1)
    got = rot.never_contacted_pool(people, h).where("channel = 'sequencer'").collect()
    assert [r.record_id for r in got] == ["new"]
    got = rot.never_contacted_pool(people, h, exclude_suppressed=False).where("channel = 'sequencer'").collect()
    assert [r.record_id for r in got] == ["old"]


def test_headroom_formula(spark):
    rows = [dict(record_id=f"p{i}", active_cold_outreach_contact=i < 150) for i in range(600)]
    got = {r.channel: r for r in rot.channel_headroom(people_df(spark, rows), empty_log(spark)).collect()}
    assert (got["sequencer"].capacity, got["sequencer"].active, got["sequencer"].headroom) == (200, 150, 50)
    assert (got["marketing"].capacity, got["marketing"].headroom) == (120, 120)


def test_rotation_order_and_pause(spark):
    people = people_df(spark, [dict(record_id=x, email=f"{x}@x", prospect_path="Never Contacted") for x in "ab"])
    entries = _entries(spark, [])
    settings = ChannelSettings(marketing_cap=1, sequencer_per_day=1, sequence_days=1)
    plan = plan_mod.daily_rotation(people, entries, empty_log(spark), RUN_DATE, settings)
    got = {(r.record_id, r.channel, r.action) for r in plan.actions.collect()}
    assert got == {("a", "marketing", "push"), ("b", "sequencer", "push")}
    paused = ChannelSettings(marketing_cap=1, sequencer_per_day=1, sequence_days=1, marketing_paused=True)
    plan = plan_mod.daily_rotation(people, entries, empty_log(spark), RUN_DATE, paused)
    assert {(r.record_id, r.channel, r.action) for r in plan.actions.collect()} == {("a", "sequencer", "push")}


def test_lead_chunks_of_400(spark):
    people = people_df(spark, [dict(record_id=f"p{i:04d}", email=f"{i}@x") for i in range(801)])
    pushes = people.select("record_id", F.lit("pool").alias("source"),
                           (F.regexp_extract("record_id", r"(\d+)", 1).cast("bigint") + 1).alias("push_rank"))
    chunks = rot.lead_chunks(pushes, people)
    sizes = sorted((r.chunk_no, r["count"]) for r in chunks.groupBy("chunk_no").count().collect())
    assert sizes == [(0, 400), (1, 400), (2, 1)]
    assert chunks.where("first_name IS NULL OR last_name IS NULL").count() == 0
    assert rot.lead_chunk_bodies(chunks).count() == 3


def test_stale_edges(spark):
    run = RUN_DATE
    people = people_df(spark, [
        dict(record_id="exact", active_marketing_contact=True, prospect_path="In Outreach",
             last_path_change_date=run - dt.timedelta(days=45)),
        dict(record_id="older", active_marketing_contact=True, prospect_path="In Outreach",
             last_path_change_date=run - dt.timedelta(days=46), channel_contact_id=""),
        dict(record_id="nodate", active_marketing_contact=True, prospect_path="In Outreach")])
    ev = rot.evict_stale_marketing(people, empty_log(spark), run).collect()
    assert [(r.record_id, r.untag) for r in ev] == [("older", False)]


def test_rotation_rerun_pushes_nobody_twice(spark, sf001, scratch_dir):
    t, store = Tables(spark, sf001), RunStore(spark, scratch_dir)
    plan = plan_mod.daily_rotation(t.people, t.list_entries, t.rotation_log, RUN_DATE)
    pushed = plan.actions.where("action = 'push'").select("record_id", "channel").collect()
    headroom = {r.channel: r.headroom for r in plan.headroom.collect()}
    for ch in ("marketing", "sequencer"):
        assert sum(1 for r in pushed if r.channel == ch) <= headroom[ch]
    assert plan_mod.write_rotation(store, plan, t.people, t.list_entries, "morning")
    assert not plan_mod.write_rotation(store, plan, t.people, t.list_entries, "morning")
    log = store.appended("rotation_log", t.rotation_log)
    assert log.count() == t.rotation_log.count() + plan.actions.where("action IN ('push', 'evict')").count()
    patches = store.latest("person_patches").count()
    again = plan_mod.daily_rotation(t.people, t.list_entries, log, RUN_DATE)
    assert again.actions.where("action = 'push'").count() == 0
    # a second run on the same day keeps what the first one wrote
    assert plan_mod.write_rotation(store, again, t.people, t.list_entries, "evening")
    assert store.appended("person_patches").count() >= patches > 0


def test_rotation_jobs_shapes(spark, sf001):
    assert jobs.channel_headroom(spark, sf001).count() == 2
    plan = jobs.daily_rotation(spark, sf001)
    assert plan.count() == plan.distinct().count()
    seq = jobs.sequencer_push_set(spark, sf001)
    ranks = sorted(r.push_rank for r in seq.collect())
    assert ranks == list(range(1, len(ranks) + 1))


def test_intake_aging_reasons(spark):
    people = people_df(spark, [
        dict(record_id="a", email="a@x", active_cold_outreach_contact=True),
        dict(record_id="b", email="b@x", do_not_migrate=True),
        dict(record_id="c", email=None),
        dict(record_id="d", email="d@x"),
        dict(record_id="e", email="e@x"),
        dict(record_id="f", email="f@x")])
    entries = _entries(spark, ["a", "b", "c", "d", "e", "f", "ghost", None])
    log = spark.createDataFrame([("e", "sequencer", "push", RUN_DATE, dt.datetime(2025, 12, 31, 8))],
                                "record_id string, channel string, action string, run_date date, created_at timestamp")
    h = _headroom(spark, 0, 2)
    triage = rot.triage_intake(entries, people, h)
    pushes = rot.sequencer_push_set(people, log, h, triage, RUN_DATE)
    got = {r.record_id: (r.reason, r.days_waiting) for r in
           rot.intake_aging(entries, people, triage, pushes, RUN_DATE).collect()}
    waited = (RUN_DATE - dt.date(2025, 6, 1)).days
    assert got == {"a": ("drop", waited), "b": ("hold_suppressed", waited), "c": ("hold_no_email", waited),
                   "e": ("push_skipped", waited), "f": ("defer", waited),
                   "ghost": ("unknown_person", waited), None: ("no_parent", waited)}
    none = _headroom(spark, 0, 0)
    stalled = rot.intake_aging(entries, people, rot.triage_intake(entries, people, none),
                               rot.sequencer_push_set(people, log, none, rot.triage_intake(entries, people, none)),
                               RUN_DATE)
    assert {r.record_id: r.reason for r in stalled.collect()}["d"] == "not_triaged"


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_rotation_steps_match_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same(jobs.stale_contacts(spark, d), d, rot.STALE_CONTACTS_SQL)
    assert_same(jobs.evict_stale_marketing(spark, d), d, rot.EVICT_STALE_MARKETING_SQL)
    assert_same(jobs.skip_processed(spark, d), d, rot.SKIP_PROCESSED_SQL)
    assert_same(jobs.channel_headroom(spark, d), d, rot.CHANNEL_HEADROOM_SQL)
    assert_same(jobs.never_contacted_pool(spark, d), d, rot.NEVER_CONTACTED_POOL_SQL)
    assert_same(jobs.triage_intake(spark, d), d, rot.TRIAGE_INTAKE_SQL)
    assert_same(jobs.sequencer_push_set(spark, d), d, rot.SEQUENCER_PUSH_SET_SQL)
    assert_same(jobs.marketing_push_set(spark, d), d, rot.MARKETING_PUSH_SET_SQL)
    assert_same(jobs.export_lead_chunks(spark, d), d, rot.EXPORT_LEAD_CHUNKS_SQL)
    assert_same(jobs.export_marketing_actions(spark, d), d, rot.EXPORT_MARKETING_ACTIONS_SQL)
    assert_same(jobs.daily_rotation(spark, d), d, rot.DAILY_ROTATION_SQL)
    assert_same(jobs.rotation_shortfall(spark, d), d, rot.ROTATION_SHORTFALL_SQL)
    assert_same(jobs.intake_aging(spark, d), d, rot.INTAKE_AGING_SQL)
    assert_same(jobs.resolve_channel_contacts(spark, d), d, rot.RESOLVE_CHANNEL_CONTACTS_SQL)
