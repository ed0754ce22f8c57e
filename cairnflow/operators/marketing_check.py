"""Compare the CRM's marketing flags with the channel's own contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnflow.functions.text import norm_email
from cairnflow.operators.identity import people_email_index


def contact_owners(people: DataFrame, channel_contacts: DataFrame) -> DataFrame:
    """Each channel row with the people it belongs to: by mirrored id, else by email; NULL for nobody."""
    ids = people.where("channel_contact_id != ''").select("record_id", "channel_contact_id")
    rows = channel_contacts.join(ids, "channel_contact_id", "left").select("row_id", "email", "tagged", "record_id")
    index = people_email_index(people).select(F.col("email").alias("_email"), F.col("record_id").alias("_by_email"))
    address = F.when(F.col("record_id").isNull(), norm_email("email"))
    return (rows.join(index, address == F.col("_email"), "left")
            .select("row_id", "email", F.coalesce("tagged", F.lit(False)).alias("tagged"), F.coalesce("record_id", "_by_email").alias("record_id")))


def reconcile_marketing(people: DataFrame, owned: DataFrame) -> DataFrame:
    """People whose marketing flag differs from the channel's tags, with the values that correct them.

    ``owned`` comes from ``contact_owners``. A person is tagged if any of their rows is.
    """
    channel = owned.where(F.col("record_id").isNotNull()).groupBy("record_id").agg(F.max("tagged").alias("_tagged"))
    tagged, flagged = F.coalesce("_tagged", F.lit(False)), F.coalesce("active_marketing_contact", F.lit(False))
    return people.join(channel, "record_id", "left").where(tagged != flagged).select(
        "record_id", F.when(tagged, "added").otherwise("removed").alias("missed"), F.col("_tagged").isNotNull().alias("in_channel"),
        F.when(tagged, "In Outreach").otherwise("Cold/Retry Pending").alias("prospect_path"), tagged.alias("active_marketing_contact"))


RECONCILE_MARKETING_SQL = """
WITH ix AS (
  SELECT email, arg_min(record_id, (created_at IS NULL, created_at, record_id)) AS record_id FROM (
    SELECT record_id, created_at, nullif(lower(trim(unnest(list_concat(coalesce(emails, []), [email])))), '') AS email FROM people)
  WHERE email IS NOT NULL GROUP BY email),
b AS (SELECT coalesce(p.record_id, ix.record_id) AS record_id, bool_or(coalesce(tagged, false)) AS tagged
      FROM channel_contacts c LEFT JOIN people p ON p.channel_contact_id = c.channel_contact_id AND c.channel_contact_id <> ''
      LEFT JOIN ix ON ix.email = lower(trim(c.email)) GROUP BY 1)
SELECT p.record_id, CASE WHEN coalesce(b.tagged, false) THEN 'added' ELSE 'removed' END AS missed, b.tagged IS NOT NULL AS in_channel,
       CASE WHEN coalesce(b.tagged, false) THEN 'In Outreach' ELSE 'Cold/Retry Pending' END AS prospect_path,
       coalesce(b.tagged, false) AS active_marketing_contact
FROM people p LEFT JOIN b USING (record_id) WHERE coalesce(p.active_marketing_contact, false) <> coalesce(b.tagged, false)
"""
