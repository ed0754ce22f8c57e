"""Who waits for an answer to their email, and how long reps take."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairnflow.functions.sequences import with_previous, with_total_before
from cairnflow.functions.time import utc_ts
from cairnflow.settings import AS_OF


def reply_waits(people: DataFrame, emails: DataFrame, reps: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """One row per wait: a run of inbound emails, ended by the next outbound one or still open.

    Emails without a person, a time or a known direction do not count. All emails are looked
    through in daily chunks; only those where the direction turns are then put in order per person.
    """
    counted = (emails.where(F.col("record_id").isNotNull() & F.col("sent_at").isNotNull() & F.col("direction").isin("inbound", "outbound"))
               .select("record_id", "email_id", "direction", "sent_at", F.to_date("sent_at").alias("_day"),
                       (F.col("direction") == "inbound").cast("bigint").alias("_in")))
    order = ["sent_at", "email_id"]
    turns = with_previous(counted, "record_id", "_day", order, "direction", "_last")
    before = with_total_before(counted, "record_id", "_day", order, "_in", "_before").select("email_id", "_before")
    turns = turns.where(F.col("_last").isNull() | (F.col("_last.direction") != F.col("direction"))).join(before, "email_id")
    total = counted.groupBy("record_id").agg(F.sum("_in").alias("_total"))
    following = Window.partitionBy("record_id").orderBy(*order)
    waits = (turns.withColumns({"answered_at": F.lead("sent_at").over(following), "_after": F.lead("_before").over(following)})
             .where("direction = 'inbound'").join(total, "record_id"))
    owners = reps.select("rep", F.explode("owner_names").alias("contact_owner"))  # a handful of rows
    covered = people.select("record_id", "contact_owner").join(F.broadcast(owners), "contact_owner").select("record_id", "rep")
    until = F.coalesce("answered_at", utc_ts(as_of))
    return waits.join(covered, "record_id", "left").select(
        F.col("email_id").alias("first_email_id"), "record_id", "rep", (F.coalesce("_after", "_total") - F.col("_before")).alias("inbound_emails"),
        F.col("sent_at").alias("waiting_since"), "answered_at", ((F.unix_micros(until) - F.unix_micros("sent_at")) / 3.6e9).alias("hours"))


REPLY_WAITS_SQL = """
WITH e AS (SELECT *, lag(direction) OVER w AS last FROM emails
           WHERE record_id IS NOT NULL AND sent_at IS NOT NULL AND direction IN ('inbound', 'outbound')
           WINDOW w AS (PARTITION BY record_id ORDER BY sent_at, email_id)),
g AS (SELECT *, count(*) FILTER (WHERE last IS DISTINCT FROM direction) OVER (PARTITION BY record_id ORDER BY sent_at, email_id) AS run FROM e),
r AS (SELECT record_id, run, any_value(direction) AS direction, arg_min(email_id, (sent_at, email_id)) AS first_email_id,
             count(*) AS inbound_emails, min(sent_at) AS waiting_since FROM g GROUP BY record_id, run),
n AS (SELECT *, lead(waiting_since) OVER (PARTITION BY record_id ORDER BY run) AS answered_at FROM r),
o(rep, owner) AS (VALUES ('pike', 'Rowan Pike'), ('pike', 'R. Pike'), ('vale', 'Imogen Vale'), ('quill', 'Tobias Quill'),
                         ('brenner', 'Sasha Brenner'), ('okafor', 'Nell Okafor'))
SELECT first_email_id, n.record_id, o.rep, inbound_emails, waiting_since, answered_at,
       (epoch_us(coalesce(answered_at, TIMESTAMPTZ '2026-01-01 00:00:00+00')) - epoch_us(waiting_since)) / 3.6e9 AS hours
FROM n LEFT JOIN people p ON p.record_id = n.record_id LEFT JOIN o ON o.owner = p.contact_owner WHERE direction = 'inbound'
"""
