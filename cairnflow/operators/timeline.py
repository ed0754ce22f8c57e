"""One ordered history per person, from tables of different shapes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnflow.functions.ranking import number_rows
from cairnflow.functions.text import norm_email
from cairnflow.operators.identity import people_email_index
from cairnflow.operators.tasks import linked_person, task_text
from cairnflow.sources.tables import Tables


def contact_timeline(t: Tables) -> DataFrame:
    """Notes, activity, channel rotation, webhook decisions and tasks of every person, numbered from the oldest.

    Each table is brought to (record_id, kind, item_id, title, happened_at) first, and copies are
    dropped there: a log event counts once, a rotation action once a day. Undated items come last.
    Numbering spreads a person with very many items over several tasks.
    """
    def items(table: DataFrame, kind: str, item_id, title, happened_at, person="record_id") -> DataFrame:
        column = lambda c: F.col(c) if isinstance(c, str) else c
        return table.select(column(person).alias("record_id"), F.lit(kind).alias("kind"), column(item_id).cast("string").alias("item_id"),
                            column(title).alias("title"), column(happened_at).alias("happened_at"))
    index = people_email_index(t.people).select(F.col("email").alias("_email"), "record_id")
    activity = (t.activity_log.select("event_id", "event_type", "timestamp", norm_email("contact_email").alias("_email"))
                .where(F.col("_email").isNotNull()).dropDuplicates(["event_id"]).join(index, "_email"))
    rotation = t.rotation_log.groupBy("record_id", "channel", "action", "run_date").agg(F.min("created_at").alias("created_at"))
    named = F.concat_ws(" ", F.date_format("run_date", "yyyy-MM-dd"), "channel", "action")
    by_id = [
        items(t.contact_notes, "note", "note_id", "title", "created_at"),
        items(rotation, "rotation", named, "action", "created_at"),
        items(t.webhook_log, "webhook", "event_id", "action", "received_at"),
        items(t.tasks, "task", "task_id", task_text(), "created_at", linked_person()),
    ]
    known = reduce(DataFrame.union, by_id).join(t.people.select("record_id"), "record_id", "left_semi")
    every = known.unionByName(items(activity, "activity", "event_id", "event_type", "timestamp"))
    return number_rows(every, ["record_id"], [F.col("happened_at").asc_nulls_last(), F.col("kind").asc(), F.col("item_id").asc()], "position")


CONTACT_TIMELINE_SQL = """
WITH ix AS (
  SELECT email, arg_min(record_id, (created_at IS NULL, created_at, record_id)) AS record_id FROM (
    SELECT record_id, created_at, nullif(lower(trim(unnest(list_concat(coalesce(emails, []), [email])))), '') AS email FROM people)
  WHERE email IS NOT NULL GROUP BY email),
i AS (
  SELECT record_id, 'note' AS kind, note_id AS item_id, title, created_at AS happened_at FROM contact_notes
  UNION ALL SELECT ix.record_id, 'activity', CAST(event_id AS VARCHAR), event_type, timestamp
    FROM (SELECT DISTINCT ON (event_id) * FROM activity_log) a JOIN ix ON ix.email = lower(trim(a.contact_email))
  UNION ALL SELECT record_id, 'rotation', strftime(run_date, '%Y-%m-%d') || ' ' || channel || ' ' || action, action, min(created_at)
    FROM rotation_log GROUP BY record_id, channel, action, run_date
  UNION ALL SELECT record_id, 'webhook', CAST(event_id AS VARCHAR), action, received_at FROM webhook_log
  UNION ALL SELECT list_filter(linked_records, lambda x: x.object IN ('people', 'people-object-id'))[1].record_id, 'task', task_id,
    coalesce(nullif(content_plaintext, ''), nullif(content, ''), ''), created_at FROM tasks)
SELECT record_id, kind, item_id, title, happened_at,
       row_number() OVER (PARTITION BY record_id ORDER BY happened_at NULLS LAST, kind, item_id) AS position
FROM i SEMI JOIN people USING (record_id)
"""
