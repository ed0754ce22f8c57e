"""Task queue, health and registry jobs over a folder of tables: each takes (spark, tables_dir)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnflow.operators import (deal_history, duplicates, events, health, marketing_check, references, registry, replies,
                                 suppression, tasks, timeline)
from cairnflow.operators.outreach import CADENCE
from cairnflow.operators.state import contact_patches, export_pending
from cairnflow.plans import task_board
from cairnflow.plans.webhook_run import write_patch_run
from cairnflow.session import checkpoint_dir
from cairnflow.settings import AS_OF, reps_frame
from cairnflow.sinks.run_store import Attempt, RunStore
from cairnflow.sources.tables import Tables
from cairnflow.sources.webhooks import ingest_webhooks


def shape_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tasks.shape_tasks(Tables(spark, tables_dir).tasks, reps_frame(spark))


def task_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tasks.task_queue(shape_tasks(spark, tables_dir))


def task_queue_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tasks.task_queue_counts(shape_tasks(spark, tables_dir), reps_frame(spark))


def task_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    reps = reps_frame(spark)
    queue = tasks.task_queue(tasks.shape_tasks(t.tasks, reps))
    return tasks.task_context(queue, t.people, t.companies, t.contact_notes,
                              tasks.queue_bound(reps)).drop("queue_rank")


def rep_task_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return task_board.rep_task_board(t, reps_frame(spark)).cards


def outcome_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tasks.outcome_options(t.people, t.outcome_registry)


def _completions(t: Tables) -> DataFrame:
    calls = events.apply_call_outcomes(ingest_webhooks(t.webhook_envelopes), t.outcome_registry, t.people)
    return calls.where(F.col("complete_task")).select("task_id")


def complete_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tasks.complete_tasks(t.tasks, _completions(t))


def redact_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.redact_logs(Tables(spark, tables_dir).webhook_log)


def webhook_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.webhook_health(Tables(spark, tables_dir).webhook_log, spark)


def recent_webhook_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.recent_webhook_events(Tables(spark, tables_dir).webhook_log)


def webhook_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed requests that arrived again under a new event_id, with the first delivery and delay."""
    return health.webhook_redeliveries(Tables(spark, tables_dir).webhook_envelopes)


def webhook_daily_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Webhook events per source and UTC day, by status."""
    return health.webhook_daily_status(Tables(spark, tables_dir).webhook_log)


def rotation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged rotation actions per run day, channel and action, with same-day repeats."""
    return health.rotation_history(Tables(spark, tables_dir).rotation_log)


def rotation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.rotation_summary(Tables(spark, tables_dir).rotation_log)


def review_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.review_backlog(Tables(spark, tables_dir).list_entries)


def registry_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.registry_listing(Tables(spark, tables_dir).outcome_registry)


def sync_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-apply the registry's own active rows as the desired set, retiring the inactive names."""
    current = Tables(spark, tables_dir).outcome_registry
    active = F.coalesce("active", F.lit(False))
    return registry.sync_registry(current, current.where(active).select("tag_name", "action_type", "action_params"),
                                  current.where(~active).select("tag_name"), AS_OF)


def missing_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Option values in pending patches that the CRM's catalog lacks, with the patches that carry them."""
    t = Tables(spark, tables_dir)
    patches = contact_patches(ingest_webhooks(t.webhook_envelopes), t.outcome_registry, t.people)
    return registry.missing_options(patches, t.option_catalog)


def call_outcome_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each call outcome does, and how often reps logged it."""
    t = Tables(spark, tables_dir)
    return registry.call_outcome_report(t.outcome_registry, events.apply_call_outcomes(
        ingest_webhooks(t.webhook_envelopes), t.outcome_registry, t.people))


def send_patches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pending writes may be sent; bodies, held writes and options to create are written beside it."""
    t = Tables(spark, tables_dir)
    pending = export_pending(t.people, contact_patches(ingest_webhooks(t.webhook_envelopes), t.outcome_registry, t.people))
    store = RunStore(spark, f"{checkpoint_dir(spark)}/cairnflow/patch_runs/{uuid.uuid4().hex}")
    store.publish("pending", lambda attempt: write_patch_run(attempt, pending, t.option_catalog))
    return store.latest("verdicts")


def broken_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References between the tables that point at nothing."""
    return references.broken_references(Tables(spark, tables_dir))


def suppression_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People who must not be contacted, and what would still reach them."""
    t = Tables(spark, tables_dir)
    return suppression.suppression_breaches(t.people, t.list_entries, t.tasks)


def contact_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything that happened with each person, oldest first."""
    return timeline.contact_timeline(Tables(spark, tables_dir))


def reply_waits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everyone's waits for an answer to their email, ended or open."""
    t = Tables(spark, tables_dir)
    return replies.reply_waits(t.people, t.emails, reps_frame(spark))


def webhook_decision_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How webhook events ended, per source and week."""
    return health.decision_reasons(Tables(spark, tables_dir).webhook_log)


def rep_cadence_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each rep is with each step of the outreach cadence."""
    return tasks.rep_cadence_progress(Tables(spark, tables_dir).tasks, reps_frame(spark), [step.label for step in CADENCE])


def deal_stage_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each deal entered and left each stage; unreadable pages are set aside beside it."""
    store = RunStore(spark, f"{checkpoint_dir(spark)}/cairnflow/deal_runs/{uuid.uuid4().hex}")
    pages = deal_history.parsed_pages(Tables(spark, tables_dir).crm_pages.where("object = 'deals'"))

    def write(attempt: Attempt) -> None:
        attempt.write("quarantine", pages.where("records is null").drop("records"))
        attempt.write("deal_stage_history", deal_history.deal_stage_history(pages))
    store.publish("pages", write)
    return store.latest("deal_stage_history")


def reconcile_marketing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People whose marketing flag the channel contradicts.

    The corrections, the people to add to the marketing list, and the tagged contacts that belong to nobody are written as one run.
    """
    t = Tables(spark, tables_dir)
    store = RunStore(spark, f"{checkpoint_dir(spark)}/cairnflow/marketing_runs/{uuid.uuid4().hex}")

    def write(attempt: Attempt) -> None:
        owned = attempt.write("contact_owners", marketing_check.contact_owners(t.people, t.channel_contacts))
        found = attempt.write("person_patches", marketing_check.reconcile_marketing(t.people, owned))
        attempt.write("list_adds", found.where("missed = 'added'").select(F.lit("marketing_targets").alias("list_slug"), "record_id"))
        attempt.write("unknown_contacts", owned.where("tagged and record_id is null").drop("record_id"))
    store.publish("check", write)
    return store.latest("person_patches")


def merge_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which record each person is folded into.

    The merged people, the absorbed records, and the list entries, tasks and notes that now point at survivors are written as one run.
    """
    t = Tables(spark, tables_dir)
    store = RunStore(spark, f"{checkpoint_dir(spark)}/cairnflow/merge_runs/{uuid.uuid4().hex}")

    def write(attempt: Attempt) -> None:
        merged = attempt.write("survivors", duplicates.merge_duplicates(t.people))
        attempt.write("people", duplicates.merged_people(t.people, merged))
        attempt.write("absorbed_people", t.people.join(merged.where("record_id != survivor_id").select("record_id", "survivor_id"), "record_id"))
        attempt.write("list_entries", duplicates.repoint(t.list_entries, "parent_record_id", merged))
        attempt.write("contact_notes", duplicates.repoint(t.contact_notes, "record_id", merged))
        attempt.write("tasks", duplicates.repoint_tasks(t.tasks, merged))
    store.publish("merge", write)
    return store.latest("survivors")
