"""Daily rotation jobs over a folder of tables: each takes (spark, tables_dir).

All use run date 2025-12-31 and both channels active.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnflow.operators import rotation as rot
from cairnflow.plans import daily_rotation as plan_mod
from cairnflow.session import checkpoint_dir
from cairnflow.settings import RUN_DATE
from cairnflow.sinks.run_store import RunStore
from cairnflow.sources.tables import Tables


def _headroom_table(t: Tables) -> DataFrame:
    return rot.channel_headroom(t.people, t.rotation_log, RUN_DATE)


def _headroom(t: Tables) -> dict[str, int]:
    return rot.headroom_values(_headroom_table(t))


def stale_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rot.stale_contacts(Tables(spark, tables_dir).people, RUN_DATE)


def evict_stale_marketing(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rot.evict_stale_marketing(t.people, t.rotation_log, RUN_DATE).select(
        "record_id", "prospect_path", "active_marketing_contact", "last_path_change_date", "untag")


def skip_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    channels = F.array(F.lit(rot.MARKETING), F.lit(rot.SEQUENCER))
    planned = (t.people.where(F.col("prospect_path") == "Never Contacted")
               .select("record_id", F.explode(channels).alias("channel"), F.lit("push").alias("action")))
    return rot.skip_processed(planned, t.rotation_log, RUN_DATE)


def channel_headroom(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _headroom_table(Tables(spark, tables_dir))


def never_contacted_pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rot.never_contacted_pool(t.people, _headroom(t)).select("channel", "record_id", "pool_rank")


def triage_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rot.triage_intake(t.list_entries, t.people, _headroom(t)).select("entry_id", "record_id", "disposition")


def _sequencer(t: Tables) -> DataFrame:
    h = _headroom(t)
    triage = rot.triage_intake(t.list_entries, t.people, h)
    return rot.sequencer_push_set(t.people, t.rotation_log, h, triage, RUN_DATE)


def sequencer_push_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sequencer(Tables(spark, tables_dir))


def _marketing(t: Tables) -> DataFrame:
    return rot.marketing_push_set(t.people, t.rotation_log, _headroom(t), RUN_DATE)


def marketing_push_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _marketing(Tables(spark, tables_dir))


def apply_list_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    h = _headroom(t)
    triage = rot.triage_intake(t.list_entries, t.people, h)
    seq = rot.sequencer_push_set(t.people, t.rotation_log, h, triage, RUN_DATE)
    mk = rot.marketing_push_set(t.people, t.rotation_log, h, RUN_DATE)
    return rot.apply_list_changes(t.list_entries, triage, seq, mk, RUN_DATE)


def daily_rotation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plan_mod.daily_rotation(t.people, t.list_entries, t.rotation_log, RUN_DATE).actions


def export_lead_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rot.lead_chunks(_sequencer(t), t.people, max_pushes=max(_headroom(t).get(rot.SEQUENCER, 0), 0))


def export_marketing_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    ev = rot.evict_stale_marketing(t.people, t.rotation_log, RUN_DATE)
    return rot.marketing_actions(_marketing(t), ev)


def resolve_channel_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stale contacts' channel ids, using people's mirrored ids as the channel's contact index."""
    t = Tables(spark, tables_dir)
    stale = rot.stale_contacts(t.people, RUN_DATE)
    index = t.people.select("channel_contact_id", "email")
    return rot.resolve_channel_contacts(stale, index)


def append_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rotation log followed by today's rows, which are written below the checkpoint folder."""
    t = Tables(spark, tables_dir)
    store = RunStore(spark, f"{checkpoint_dir(spark)}/cairnflow/rotation_runs/{uuid.uuid4().hex}")
    plan = plan_mod.daily_rotation(t.people, t.list_entries, t.rotation_log, RUN_DATE)
    store.publish(f"rotation-{RUN_DATE}", lambda attempt: attempt.write("rotation_log", plan_mod.log_rows(plan, RUN_DATE), partition_by=["run_date"]))
    return store.appended("rotation_log", t.rotation_log)


def rotation_shortfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far today's pushes fall short of each channel's headroom."""
    t = Tables(spark, tables_dir)
    return plan_mod.rotation_shortfall(plan_mod.daily_rotation(t.people, t.list_entries, t.rotation_log, RUN_DATE))


def intake_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intake entries still on the list after today's rotation: days waited and the reason."""
    t = Tables(spark, tables_dir)
    plan = plan_mod.daily_rotation(t.people, t.list_entries, t.rotation_log, RUN_DATE)
    return rot.intake_aging(t.list_entries, t.people, plan.triage, plan.sequencer_pushes, RUN_DATE)
