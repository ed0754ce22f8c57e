"""The daily rotation as one action plan, and the writes that carry it out.

Order matters and is expressed by data flow: evictions feed marketing
headroom, marketing pushes leave the sequencer pool, intake comes before the
pool. A dry run builds the identical plan and writes nothing; a live run
materialises the plan (a reliable checkpoint) before appending to the log
the plan itself reads.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnflow.functions.time import as_date
from cairnflow.operators import rotation as rot
from cairnflow.settings import RUN_DATE, ChannelSettings
from cairnflow.sinks.run_store import Attempt, RunStore


@dataclass
class RotationPlan:
    headroom: DataFrame
    evictions: DataFrame
    marketing_pushes: DataFrame
    triage: DataFrame
    sequencer_pushes: DataFrame
    actions: DataFrame


def _none_like(df: DataFrame) -> DataFrame:
    return df.where(F.lit(False))


def daily_rotation(people: DataFrame, entries: DataFrame, rotation_log: DataFrame,
                   run_date=RUN_DATE, settings: ChannelSettings = ChannelSettings()) -> RotationPlan:
    """Plan today's evictions and pushes for both channels; a paused channel does nothing."""
    headroom = rot.channel_headroom(people, rotation_log, run_date, settings)
    limits = rot.headroom_values(headroom)
    evictions = rot.evict_stale_marketing(people, rotation_log, run_date, settings.stale_days)
    marketing = rot.marketing_push_set(people, rotation_log, limits, run_date, settings.exclude_suppressed)
    if settings.marketing_paused:
        evictions, marketing = _none_like(evictions), _none_like(marketing)
    triage = rot.triage_intake(entries, people, limits)
    # People pushed to marketing in this run, or logged as such earlier today, leave the sequencer pool.
    earlier = rot.logged_today(rotation_log, run_date, rot.MARKETING, "push").select("record_id")
    already = (marketing.select("record_id").unionByName(earlier)
               .select("record_id", F.lit(rot.SEQUENCER).alias("channel")))
    sequencer = rot.sequencer_push_set(people, rotation_log, limits, triage, run_date,
                                       settings.exclude_suppressed, exclude=already)
    if settings.sequencer_paused:
        triage, sequencer = _none_like(triage), _none_like(sequencer)
    actions = (evictions.select("record_id", F.lit(rot.MARKETING).alias("channel"), F.lit("evict").alias("action"))
               .unionByName(marketing.select("record_id", F.lit(rot.MARKETING).alias("channel"),
                                             F.lit("push").alias("action")))
               .unionByName(sequencer.select("record_id", F.lit(rot.SEQUENCER).alias("channel"),
                                             F.lit("push").alias("action")))
               .unionByName(triage.where(F.col("disposition") != "push")
                            .select("record_id", F.lit(rot.SEQUENCER).alias("channel"),
                                    F.col("disposition").alias("action")))
               .distinct())
    return RotationPlan(headroom, evictions, marketing, triage, sequencer, actions)


def log_rows(plan: RotationPlan, run_date=RUN_DATE) -> DataFrame:
    """Rotation log rows for the plan's pushes and evictions, stamped with the write time."""
    return (plan.actions.where(F.col("action").isin("push", "evict"))
            .select("record_id", "channel", "action", F.lit(as_date(run_date)).alias("run_date"),
                    F.current_timestamp().alias("created_at")))


def person_patches(plan: RotationPlan, run_date=RUN_DATE) -> DataFrame:
    """Person changes implied by the plan (eviction, marketing push, sequencer push)."""
    day = F.lit(as_date(run_date))
    ev = plan.evictions.select("record_id", F.col("prospect_path"), F.col("last_path_change_date"),
                               F.col("active_marketing_contact"),
                               F.lit(None).cast("boolean").alias("active_cold_outreach_contact"))
    mk = plan.marketing_pushes.select("record_id", F.lit("In Outreach").alias("prospect_path"),
                                      day.alias("last_path_change_date"),
                                      F.lit(True).alias("active_marketing_contact"),
                                      F.lit(None).cast("boolean").alias("active_cold_outreach_contact"))
    sq = plan.sequencer_pushes.select("record_id", F.lit("In Outreach").alias("prospect_path"),
                                      day.alias("last_path_change_date"),
                                      F.lit(None).cast("boolean").alias("active_marketing_contact"),
                                      F.lit(True).alias("active_cold_outreach_contact"))
    return ev.unionByName(mk).unionByName(sq)


def write_rotation(store: RunStore, plan: RotationPlan, people: DataFrame, entries: DataFrame, run_id: str,
                   run_date=RUN_DATE) -> bool:
    """Carry out the plan as one run: log rows, person patches, list entries, lead chunks, channel actions.

    A repeated run writes nothing, and a second run on the same day keeps the first one's files.
    The log is the stored one followed by the runs' rows, ``store.appended("rotation_log", log)``, so nothing is copied.
    """
    def write(attempt: Attempt) -> None:
        attempt.write("rotation_log", log_rows(plan, run_date), partition_by=["run_date"])
        attempt.write("person_patches", person_patches(plan, run_date))
        attempt.write("list_entries", rot.apply_list_changes(entries, plan.triage, plan.sequencer_pushes, plan.marketing_pushes, run_date))
        limits = rot.headroom_values(plan.headroom)
        chunks = rot.lead_chunks(plan.sequencer_pushes, people, max_pushes=max(limits.get(rot.SEQUENCER, 0), 0))
        attempt.write_lines("lead_chunks", rot.lead_chunk_bodies(chunks).select(F.to_json(F.struct("*")).alias("value")))
        attempt.write("marketing_actions", rot.marketing_actions(plan.marketing_pushes, plan.evictions))
    return store.publish(run_id, write)


def rotation_shortfall(plan: RotationPlan) -> DataFrame:
    """Per channel: headroom, people pushed and the shortfall (headroom not filled this run)."""
    pushed = (plan.actions.where(F.col("action") == "push")
              .groupBy("channel").agg(F.count(F.lit(1)).alias("pushed")))
    return (plan.headroom.select("channel", "headroom").join(pushed, "channel", "left")
            .select("channel", "headroom", F.coalesce("pushed", F.lit(0)).cast("bigint").alias("pushed"),
                    F.greatest(F.lit(0), F.col("headroom") - F.coalesce("pushed", F.lit(0)))
                    .cast("bigint").alias("shortfall")))
