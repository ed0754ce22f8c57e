"""Build the email to send for a task from its request, a stored draft or the task's link."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnflow.functions.text import is_blank


def resolve_task_drafts(requests: DataFrame, drafts: DataFrame, tasks: DataFrame,
                        people: DataFrame) -> DataFrame:
    """One message row per request (task_id, rep, subject, body).

    A subject or body that is NULL is taken from the newest stored draft for the
    task, and the draft's person is the recipient; when both are given the
    task's first link of any type is the recipient. Empty text counts as given.
    status is 'ok' or one of 'no_draft', 'no_link', 'no_email'.
    """
    d = drafts.groupBy("task_id").agg(
        F.max_by(F.struct("contact_record_id", "subject", "body"), F.struct(F.col("created_at").isNotNull(), "created_at")).alias("_d"))
    link = tasks.select("task_id", F.get(F.col("linked_records"), 0)["record_id"].alias("_link"))
    j = requests.join(d, "task_id", "left").join(link, "task_id", "left")
    use_draft = F.col("subject").isNull() | F.col("body").isNull()
    person = F.when(use_draft, F.col("_d.contact_record_id")).otherwise(F.col("_link"))
    j = j.select("task_id", "rep", use_draft.alias("_use_draft"), F.col("_d").isNotNull().alias("_has_draft"),
                 F.coalesce("subject", "_d.subject").alias("subject"),
                 F.coalesce("body", "_d.body").alias("body"),
                 person.alias("record_id"))
    p = people.select(F.col("record_id").alias("_pid"), "email")
    j = j.join(p, F.col("record_id") == F.col("_pid"), "left")
    status = (F.when(F.col("_use_draft") & ~F.col("_has_draft"), F.lit("no_draft"))
              .when(F.col("record_id").isNull(), F.lit("no_link"))
              .when(is_blank(F.col("email")), F.lit("no_email"))
              .otherwise(F.lit("ok")))
    return j.select("task_id", "rep", "record_id", "email", "subject", "body", status.alias("status"))
