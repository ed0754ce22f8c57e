"""Properties that hold for any data: row counts kept, sums that add up, and answers that do
not depend on how the input is split into partitions or ordered."""

from __future__ import annotations

from pyspark.sql import functions as F
from cairnflow.jobs import rotation as rotation_jobs
from cairnflow.sources.tables import Tables


def _rows(df):
    return sorted(tuple(map(repr, r)) for r in df.collect())


def test_report_ignores_input_partitioning(spark, sf01):
    t = Tables(spark, sf01)
    from cairnflow.plans.campaign_report import campaign_report
    base = campaign_report(t.campaigns, t.list_entries, t.people, t.activity_log, t.deals)
    spread = campaign_report(t.campaigns.repartition(5), t.list_entries.repartition(3), t.people.repartition(6),
                             t.activity_log.repartition(9), t.deals.repartition(4))
    assert _rows(base) == _rows(spread)


def test_pushes_stay_within_headroom(spark, sf01, odd_dir):
    for d in (sf01, odd_dir):
        headroom = {r.channel: r.headroom for r in rotation_jobs.channel_headroom(spark, d).collect()}
        plan = rotation_jobs.daily_rotation(spark, d)
        pushed = {r.channel: r.n for r in plan.where(F.col("action") == "push").groupBy("channel")
                  .agg(F.count(F.lit(1)).alias("n")).collect()}
        for channel, n in pushed.items():
            assert n <= max(headroom.get(channel, 0), 0), (d, channel)
        assert plan.groupBy("record_id", "channel", "action").count().where(F.col("count") > 1).count() == 0


def test_list_changes_law(spark, sf01, odd_dir):
    from cairnflow.operators import rotation as rot
    from cairnflow.settings import RUN_DATE
    for d in (sf01, odd_dir):
        t = Tables(spark, d)
        h = rot.headroom_values(rot.channel_headroom(t.people, t.rotation_log, RUN_DATE))
        triage = rot.triage_intake(t.list_entries, t.people, h)
        seq = rot.sequencer_push_set(t.people, t.rotation_log, h, triage, RUN_DATE)
        mkt = rot.marketing_push_set(t.people, t.rotation_log, h, RUN_DATE)
        out = rotation_jobs.apply_list_changes(spark, d)
        removals = rot.intake_removals(triage, seq).count()
        members = t.list_entries.where(F.col("list_slug") == rot.MARKETING_LIST).select(
            F.col("parent_record_id").alias("record_id"))
        new = mkt.select("record_id").distinct().join(members, "record_id", "left_anti").count()
        assert out.count() == t.list_entries.count() - removals + new
        assert out.select("entry_id").distinct().count() == out.count()
        kept = out.join(t.list_entries.select("entry_id", F.col("list_slug").alias("_s"),
                                              F.col("parent_record_id").alias("_p")), "entry_id")
        assert kept.where(~F.col("list_slug").eqNullSafe(F.col("_s")) |
                          ~F.col("parent_record_id").eqNullSafe(F.col("_p"))).count() == 0


def test_complete_tasks_keeps_every_task(spark, sf01, odd_dir):
    from cairnflow.jobs import operations as operation_jobs
    for d in (sf01, odd_dir):
        t = Tables(spark, d)
        out = operation_jobs.complete_tasks(spark, d)
        assert out.count() == t.tasks.count()
        j = out.join(t.tasks.select("task_id", F.col("is_completed").alias("_was")), "task_id")
        # completion only ever adds: a completed task stays completed, completed_now only for open ones
        assert j.where(F.col("_was") & ~F.coalesce(F.col("is_completed"), F.lit(False))).count() == 0
        assert j.where(F.col("completed_now") & F.coalesce(F.col("_was"), F.lit(False))).count() == 0
        assert j.where(F.col("completed_now") & ~F.col("is_completed")).count() == 0
