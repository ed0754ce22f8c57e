"""Carry landed webhooks to their end: decide each one, change people, and write all that follows.

Bodies are decoded once and every feed is decided once; the stored decisions then feed all
outputs. One run writes every table through a ``RunStore``, so a retry repeats nothing and readers
never see people changed without the notes, task completions and logs that belong to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnflow.operators import events, registry, state, tasks
from cairnflow.operators.identity import people_email_index
from cairnflow.sinks.run_store import Attempt, RunStore
from cairnflow.sources.webhooks import FORMAT_JSON, ingest_webhooks

FEEDS = ("sequencer", "tag", "form", "call")


def _outcomes(df: DataFrame, route: Column | str, decision: Column | str, record_id: Column | None = None,
              **flags: Column) -> DataFrame:
    no = F.lit(False)
    return df.select("event_id", (F.lit(route) if isinstance(route, str) else route).alias("route"),
                     (F.col(decision) if isinstance(decision, str) else decision).alias("decision"),
                     (F.lit(None).cast("string") if record_id is None else record_id).alias("record_id"),
                     *[F.coalesce(flags.get(name, no), no).alias(name) for name in ("note_added", "task_closed", "list_added")])


def call_notes(calls: DataFrame) -> DataFrame:
    """Rows for the notes table, with an id made from the event's."""
    return events.call_outcome_notes(calls).select(
        F.concat(F.lit("call-"), F.col("event_id").cast("string")).alias("note_id"), "record_id", "title", "content", "created_at")


def write_lines(bodies: DataFrame) -> DataFrame:
    """One JSON object per person: the record id and the values to write."""
    head = F.regexp_replace(F.to_json(F.struct("record_id")), "[}]$", ',"values":')
    return bodies.select(F.concat(head, "body", F.lit("}")).alias("value"))


def write_patch_run(attempt: Attempt, bodies: DataFrame, catalog: DataFrame) -> None:
    """Check pending write bodies against the option catalog and write what follows.

    verdicts holds one row per body, outbox the bodies to send as JSON lines, quarantine the
    held bodies with their missing options, and options_to_create how many writes each of those holds back.
    """
    checked = attempt.write("checked", registry.check_options(bodies, catalog))
    attempt.write_lines("outbox", write_lines(checked.where(F.col("verdict") == "send")))
    held = attempt.write("quarantine", checked.where(F.col("verdict") == "hold").drop("verdict"))
    attempt.write("options_to_create", registry.options_to_create(held))
    attempt.write("verdicts", checked.select("record_id", "verdict", "missing"))


def write_webhook_run(attempt: Attempt, envelopes: DataFrame, outcomes: DataFrame, people: DataFrame, task_table: DataFrame) -> None:
    """Decide ``envelopes`` and write one run's tables:

    payloads, the decisions of each feed, people, tasks, outbox (JSON lines), contact_notes,
    list_adds, webhook_log, activity_log, and outcomes with one row per envelope.
    """
    feed = F.when(F.col("route").isin(*FEEDS), F.col("route")).otherwise("other")
    decoded = attempt.write("payloads", ingest_webhooks(envelopes).withColumn("feed", feed), partition_by=["feed"])
    index = attempt.write("email_index", people_email_index(people))
    of = {name: decoded.where(F.col("feed") == name) for name in (*FEEDS, "other")}
    sequencer = attempt.write("sequencer_decisions", events.sequencer_event_patches(of["sequencer"]))
    tags = attempt.write("tag_decisions", events.tag_sync(of["tag"], people, index=index))
    forms = attempt.write("form_decisions", events.form_fill_activity(of["form"], people, index))
    calls = attempt.write("call_decisions", events.apply_call_outcomes(of["call"], outcomes, people))

    patching = sequencer.where(F.col("disposition") == "patch")
    tagged, filled = tags.where(F.col("status") == "ok"), forms.where(F.col("status") == "ok")
    applied = calls.where(F.col("status") == "applied")
    folded = attempt.write("person_changes", state.fold_patches(state.stack_patches(patching, tagged, filled, applied)))
    attempt.write("people", state.apply_folded(people, folded))
    attempt.write_lines("outbox", write_lines(state.export_folded(people, folded)))
    attempt.write("contact_notes", call_notes(calls))
    closing = applied.where(F.col("complete_task")).select("task_id")
    attempt.write("tasks", tasks.completed_tasks_snapshot(task_table, closing))
    attempt.write("list_adds", events.tag_list_adds(tags))
    attempt.write("webhook_log", events.tag_audit_log_rows(tags))
    attempt.write("activity_log", events.form_fill_log_rows(forms))

    known = people.select(F.col("record_id").alias("_known"))
    held = task_table.select(F.col("task_id").alias("_held")).join(closing.distinct(), F.col("_held") == F.col("task_id"), "left_semi")
    changes = F.when(F.col("disposition") == "patch", F.col("_known"))
    ends = [
        _outcomes(sequencer.join(known, F.col("record_id") == F.col("_known"), "left"), "sequencer", "disposition", changes),
        _outcomes(tags, "tag", "action", F.col("record_id"), list_added=(F.col("status") == "ok") & (F.col("action") == "added")),
        _outcomes(forms, "form", F.coalesce("reason", F.lit("ok")), F.when(F.col("status") == "ok", F.col("record_id"))),
        _outcomes(calls.join(held, F.col("task_id") == F.col("_held"), "left"), "call", "status",
                  F.when(F.col("status") == "applied", F.col("record_id")),
                  note_added=F.col("note_title").isNotNull(), task_closed=F.col("complete_task") & F.col("_held").isNotNull()),
        _outcomes(of["call"].where(F.col("format") != FORMAT_JSON), "call", F.lit("invalid_body")),
        _outcomes(of["other"], F.col("route"), F.lit("unknown_route")),
    ]
    stacked = ends[0]
    for part in ends[1:]:
        stacked = stacked.unionByName(part)
    attempt.write("outcomes", stacked)


def process_webhooks(store: RunStore, run_id: str, envelopes: DataFrame, outcomes: DataFrame, people: DataFrame,
                     task_table: DataFrame) -> DataFrame:
    """Process ``envelopes`` as run ``run_id`` on top of what earlier runs left; the outcomes of all runs.

    ``people`` and ``task_table`` are the tables before the first run. Batches must come in order of
    arrival: each starts from the people and tasks that the one before it wrote.
    """
    people, task_table = store.latest("people", people), store.latest("tasks", task_table)
    store.publish(run_id, lambda attempt: write_webhook_run(attempt, envelopes, outcomes, people, task_table))
    return store.appended("outcomes")
