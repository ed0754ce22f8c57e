"""Run the rep batch job day after day, each run starting from what the earlier ones saved."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnflow.operators import outreach as o
from cairnflow.operators.drafts import resolve_task_drafts
from cairnflow.plans.outreach_run import outreach_run
from cairnflow.schemas import TASKS
from cairnflow.sinks.run_store import Attempt, RunStore

Writer = Callable[[DataFrame], DataFrame]


def run_day(store: RunStore, people: DataFrame, companies: DataFrame, reps: DataFrame, day: dt.date,
            writer: Writer = o.template_writer) -> bool:
    """One day's run, saved as a whole: batch, tasks, drafts, path changes, checkpoint and failures.

    People checkpointed by earlier runs are left out before the candidate window is cut. Contacts whose
    drafting fails are reported and stay eligible. False if the day was already run.
    """
    def write(attempt: Attempt) -> None:
        run = outreach_run(people, companies, reps, store.appended("checkpoint"), writer, day)
        date = F.lit(day).alias("run_date")
        attempt.write("batch", run.batch.select(date, "rep", "record_id", "batch_pos"))
        attempt.write("tasks", run.tasks)
        attempt.write("drafts", run.drafts)
        attempt.write("path_changes", run.patches)
        attempt.write("checkpoint", run.checkpoint)
        attempt.write("failures", run.failures.select(date, "record_id", "reason"))
    return store.publish(f"outreach-{day:%Y-%m-%d}", write)


def stored_messages(store: RunStore, people: DataFrame) -> DataFrame:
    """The messages to send, built from the saved drafts of all runs, with their due times and batch places.

    The drafts are bounded by the batches: three per contact, ``BATCH_SIZE`` contacts per rep and day.
    """
    tasks, none = store.appended("tasks").where(F.col("draft_key").isNotNull()), F.lit(None).cast("string")
    link = F.array(F.struct(F.lit("people").alias("object"), "record_id")).cast(TASKS["linked_records"].dataType)
    messages = resolve_task_drafts(tasks.select("task_id", "rep", none.alias("subject"), none.alias("body")), store.appended("drafts"),
                                   tasks.select("task_id", link.alias("linked_records")), people)
    placed = store.appended("batch").join(store.appended("checkpoint").select(
        F.col("contact_record_id").alias("record_id"), F.col("batch_date").alias("run_date")), ["record_id", "run_date"])
    return (messages.select("task_id", F.col("email").alias("recipient"), "subject", "body")
            .join(tasks.select("task_id", "record_id", "draft_key", "due_at"), "task_id").join(placed, "record_id")
            .select("run_date", "rep", "record_id", "batch_pos", "draft_key", "due_at", "recipient", "subject", "body"))


def outreach_week(store: RunStore, people: DataFrame, companies: DataFrame, reps: DataFrame, days: Sequence[dt.date],
                  writers: Callable[[dt.date], Writer] = lambda day: o.template_writer) -> DataFrame:
    """Run every day of ``days`` in order, each with its own drafting writer, and return all messages."""
    for day in days:
        run_day(store, people, companies, reps, day, writers(day))
    return stored_messages(store, people)
