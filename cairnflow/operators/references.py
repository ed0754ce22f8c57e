"""Find references between the tables that point at nothing, before joins drop those rows unseen."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnflow.functions.text import is_blank, norm_email, strip
from cairnflow.operators.identity import people_email_index
from cairnflow.operators.tasks import PERSON_OBJECTS
from cairnflow.sources.tables import Tables


def broken_references(t: Tables) -> DataFrame:
    """One row per reference and value that its target table lacks, with the rows that carry it.

    All references are stacked and counted per value first. What is left, at most one row
    per distinct value, meets all targets in a single anti-join.
    """
    links = F.filter("linked_records", lambda link: link["object"].isin(*PERSON_OBJECTS))
    linked = t.tasks.select(F.explode(F.array_distinct(F.transform(links, lambda link: link["record_id"]))).alias("record_id"))
    # a repeated append copies whole rows, so any row of an event will do
    activity = t.activity_log.select("event_id", "contact_email").dropDuplicates(["event_id"])

    def refer(name: str, table: DataFrame, value: Column | str, target: str) -> DataFrame:
        return table.select(F.lit(name).alias("reference"), F.lit(target).alias("target"), (F.col(value) if isinstance(value, str) else value).alias("value"))
    references = [
        refer("people.company_id", t.people, "company_id", "companies"),
        refer("deals.campaign_id", t.deals, "campaign_id", "campaigns"),
        refer("list_entries.parent_record_id", t.list_entries, "parent_record_id", "people"),
        refer("contact_notes.record_id", t.contact_notes, "record_id", "people"),
        refer("webhook_log.record_id", t.webhook_log, "record_id", "people"),
        refer("rotation_log.record_id", t.rotation_log, "record_id", "people"),
        refer("tasks.linked_records", linked, "record_id", "people"),
        refer("campaigns.target_list_slug", t.campaigns, strip("target_list_slug"), "lists"),
        refer("activity_log.contact_email", activity, norm_email("contact_email"), "addresses"),
    ]
    targets = [
        t.people.select(F.lit("people").alias("target"), F.col("record_id").alias("value")),
        t.companies.select(F.lit("companies"), "company_id"),
        t.campaigns.select(F.lit("campaigns"), "campaign_id"),
        t.list_entries.select(F.lit("lists"), "list_slug").distinct(),
        people_email_index(t.people).select(F.lit("addresses"), "email"),
    ]
    carried = (reduce(DataFrame.union, references).where(~is_blank("value"))
               .groupBy("reference", "target", "value").agg(F.count(F.lit(1)).alias("row_count")))
    return carried.join(reduce(DataFrame.union, targets), ["target", "value"], "left_anti").select("reference", "value", "row_count")


BROKEN_REFERENCES_SQL = """
WITH a AS (SELECT DISTINCT event_id, lower(trim(contact_email)) AS v FROM activity_log),
addresses AS (SELECT lower(trim(unnest(list_concat(coalesce(emails, []), [email])))) AS v FROM people),
links AS (SELECT DISTINCT task_id, l.record_id AS v FROM (SELECT task_id, unnest(linked_records) AS l FROM tasks)
          WHERE l.object IN ('people', 'people-object-id')),
r AS (
  SELECT 'people.company_id' AS reference, company_id AS value FROM people WHERE company_id NOT IN (SELECT company_id FROM companies)
  UNION ALL SELECT 'deals.campaign_id', campaign_id FROM deals WHERE campaign_id NOT IN (SELECT campaign_id FROM campaigns)
  UNION ALL SELECT 'list_entries.parent_record_id', parent_record_id FROM list_entries WHERE parent_record_id NOT IN (SELECT record_id FROM people)
  UNION ALL SELECT 'contact_notes.record_id', record_id FROM contact_notes WHERE record_id NOT IN (SELECT record_id FROM people)
  UNION ALL SELECT 'webhook_log.record_id', record_id FROM webhook_log WHERE record_id NOT IN (SELECT record_id FROM people)
  UNION ALL SELECT 'rotation_log.record_id', record_id FROM rotation_log WHERE record_id NOT IN (SELECT record_id FROM people)
  UNION ALL SELECT 'tasks.linked_records', v FROM links WHERE v NOT IN (SELECT record_id FROM people)
  UNION ALL SELECT 'campaigns.target_list_slug', trim(target_list_slug) FROM campaigns
    WHERE trim(target_list_slug) NOT IN (SELECT list_slug FROM list_entries WHERE list_slug IS NOT NULL)
  UNION ALL SELECT 'activity_log.contact_email', v FROM a WHERE v NOT IN (SELECT v FROM addresses WHERE v IS NOT NULL))
SELECT reference, value, count(*) AS row_count FROM r WHERE trim(value) <> '' GROUP BY ALL
"""
