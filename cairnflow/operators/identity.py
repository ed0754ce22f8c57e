"""Person lookup by CRM id or email address.

The email index has one row per normalised address, so joining events to it
never multiplies an event, even when a shared address (a front desk) belongs
to many people: the oldest holder wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnflow.functions.text import after_first_colon, col_, norm_email, strip


def people_email_index(people: DataFrame) -> DataFrame:
    """One row per address: the oldest (created_at, record_id) holder and the holder count.

    People without a creation time rank after all dated holders.
    """
    addresses = F.array_union(F.coalesce(F.col("emails"), F.array().cast("array<string>")),
                              F.array(F.col("email")))
    x = (people.select("record_id", "created_at", F.explode(addresses).alias("raw"))
         .select(norm_email("raw").alias("email"), "record_id", "created_at")
         .where(F.col("email").isNotNull()))
    return (x.groupBy("email")
            .agg(F.min(F.struct(F.col("created_at").isNull().alias("_undated"), "created_at",
                                "record_id")).alias("_first"),
                 F.count_distinct("record_id").alias("holders"))
            .select("email", F.col("_first.record_id").alias("record_id"),
                    F.col("holders").cast("bigint").alias("holders")))


def sent_record_id(raw) -> F.Column:
    """The bare record id from a field such as ``person:<id>``; NULL when blank."""
    s = strip(after_first_colon(strip(col_(raw))))
    return F.when(s != "", s)


def resolve_identity(events: DataFrame, people: DataFrame,
                     index: DataFrame | None = None) -> DataFrame:
    """Add record_id and matched_by to rows carrying ``sent_id`` and ``email`` columns.

    A live sent id wins ('record_id'); else the email index ('email', or
    'email_fallback_stale_id' when a dead id was sent); else 'no_email' or
    'no_match' with a NULL record_id. Row count is preserved.
    """
    index = index if index is not None else people_email_index(people)
    ids = people.select(F.col("record_id").alias("_live_id"))
    by_mail = index.select(F.col("email").alias("_idx_email"), F.col("record_id").alias("_mail_id"))
    j = (events.join(ids, events["sent_id"] == ids["_live_id"], "left")
         .join(by_mail, F.col("email") == F.col("_idx_email"), "left"))
    matched_by = (F.when(F.col("_live_id").isNotNull(), F.lit("record_id"))
                  .when(F.col("email").isNull(), F.lit("no_email"))
                  .when(F.col("_mail_id").isNull(), F.lit("no_match"))
                  .when(F.col("sent_id").isNotNull(), F.lit("email_fallback_stale_id"))
                  .otherwise(F.lit("email")))
    record_id = F.when(F.col("_live_id").isNotNull(), F.col("_live_id")).otherwise(F.col("_mail_id"))
    return (j.withColumn("record_id", record_id)
            .withColumn("matched_by", matched_by)
            .drop("_live_id", "_idx_email", "_mail_id"))


PEOPLE_EMAIL_INDEX_SQL = """
WITH a AS (
  SELECT record_id, created_at, nullif(lower(trim(x)), '') AS email
  FROM (SELECT record_id, created_at, unnest(list_concat(coalesce(emails, []), [email])) AS x FROM people))
SELECT email, arg_min(record_id, (created_at IS NULL, created_at, record_id)) AS record_id,
       CAST(count(DISTINCT record_id) AS BIGINT) AS holders
FROM a WHERE email IS NOT NULL GROUP BY email
"""
