"""People who must not be contacted but would still be reached."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnflow.functions.text import norm_email
from cairnflow.operators.tasks import linked_person, task_text, type_of


def suppression_breaches(people: DataFrame, list_entries: DataFrame, tasks: DataFrame, intake: str = "intake") -> DataFrame:
    """One row per barred person and way in which they would still be reached.

    A bar spreads from a suppressed person to everyone with the same address. It goes by way
    of the distinct suppressed addresses, so people who share one are never paired.
    """
    suppressed = F.coalesce(F.col("suppression") == "Unsubscribed", F.lit(False)) | F.coalesce("do_not_migrate", F.lit(False))
    p = people.select("record_id", norm_email("email").alias("email"), suppressed.alias("suppressed"),
                      "active_marketing_contact", "active_cold_outreach_contact")
    addresses = p.where("suppressed and email is not null").select("email").distinct().withColumn("_shared", F.lit(True))
    barred = p.join(addresses, "email", "left").where(F.col("suppressed") | F.col("_shared"))
    reason = F.when(F.col("suppressed"), "suppressed").otherwise("shared_email")
    waiting = (list_entries.where(F.col("list_slug") == intake).groupBy(F.col("parent_record_id").alias("record_id"))
               .agg(F.count(F.lit(1)).alias("_intake")))
    mails = (tasks.where(~F.coalesce("is_completed", F.lit(False)) & (type_of(task_text()) == "email"))
             .groupBy(linked_person().alias("record_id")).agg(F.count(F.lit(1)).alias("_mails")))
    flag = lambda name: F.when(F.col(name), F.lit(1).cast("bigint"))
    reaches = F.create_map(F.lit("marketing"), flag("active_marketing_contact"), F.lit("sequencer"), flag("active_cold_outreach_contact"),
                           F.lit("intake"), F.col("_intake"), F.lit("email_task"), F.col("_mails"))
    return (barred.join(waiting, "record_id", "left").join(mails, "record_id", "left")
            .select("record_id", reason.alias("reason"), F.explode(reaches).alias("reach", "items"))
            .where(F.col("items").isNotNull()).select("record_id", "reach", "reason", "items"))


SUPPRESSION_BREACHES_SQL = """
WITH p AS (SELECT record_id, nullif(lower(trim(email)), '') AS email, active_marketing_contact AS m, active_cold_outreach_contact AS c,
                  coalesce(suppression = 'Unsubscribed', false) OR coalesce(do_not_migrate, false) AS s FROM people),
b AS (SELECT *, CASE WHEN s THEN 'suppressed' ELSE 'shared_email' END AS reason FROM p
      WHERE s OR email IN (SELECT email FROM p WHERE s AND email IS NOT NULL)),
t AS (SELECT list_filter(linked_records, lambda x: x.object IN ('people', 'people-object-id'))[1].record_id AS record_id FROM tasks
      WHERE NOT coalesce(is_completed, false)
        AND lower(trim(coalesce(nullif(content_plaintext, ''), nullif(content, ''), ''))) LIKE 'email%')
SELECT record_id, 'marketing' AS reach, reason, CAST(1 AS BIGINT) AS items FROM b WHERE m
UNION ALL SELECT record_id, 'sequencer', reason, 1 FROM b WHERE c
UNION ALL SELECT b.record_id, 'intake', any_value(reason), count(*) FROM b JOIN list_entries l
  ON l.parent_record_id = b.record_id WHERE l.list_slug = 'intake' GROUP BY b.record_id
UNION ALL SELECT b.record_id, 'email_task', any_value(reason), count(*) FROM b JOIN t USING (record_id) GROUP BY b.record_id
"""
