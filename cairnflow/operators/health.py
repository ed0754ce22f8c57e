"""Operational reports: webhook liveness, recent events, rotation summary, review backlog, redaction."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairnflow.functions.ranking import top_rows
from cairnflow.functions.text import is_blank, strip, strip_sql
from cairnflow.functions.time import utc_date, utc_ts
from cairnflow.settings import AS_OF, HEALTH_SOURCES

# Credential shapes scrubbed from log text, matched case-insensitively:
# an API key, a warehouse token (16+ characters) and a bearer token.
SECRET_PATTERN = r"(?iU)sk-ant-[\w-]+|md_[\w-]{16,}|Bearer\s+[\w.=-]+"
REDACTED = "[REDACTED]"


def redact(c):
    """Replace every credential match with the placeholder; NULL becomes ''."""
    return F.regexp_replace(F.coalesce(c, F.lit("")), SECRET_PATTERN, REDACTED)


def redact_logs(webhook_log: DataFrame, tail: int | None = None) -> DataFrame:
    """event_id and redacted detail; an optional tail cut applies after redaction."""
    detail = redact(F.col("detail"))
    if tail is not None:
        detail = F.right(detail, F.lit(tail))
    return webhook_log.select("event_id", detail.alias("detail"))


def webhook_health(webhook_log: DataFrame, spark: SparkSession,
                   sources: tuple[str, ...] = HEALTH_SOURCES,
                   as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per listed source: last event, last ok event, total and last-7-days counts."""
    since = utc_ts(as_of - dt.timedelta(days=7))
    per = (webhook_log.where(F.col("source").isin(*sources))
           .groupBy("source")
           .agg(F.max("received_at").alias("last_event_at"),
                F.max(F.when(F.col("status") == "ok", F.col("received_at"))).alias("last_ok_at"),
                F.count(F.lit(1)).alias("events_total"),
                F.count_if(F.col("received_at") > since).alias("events_7d")))
    listed = spark.createDataFrame([(s,) for s in sources], "source string")
    return (listed.join(per, "source", "left")
            .select("source", "last_event_at", "last_ok_at",
                    F.coalesce("events_total", F.lit(0)).cast("bigint").alias("events_total"),
                    F.coalesce("events_7d", F.lit(0)).cast("bigint").alias("events_7d")))


def recent_webhook_events(webhook_log: DataFrame, n: int = 10) -> DataFrame:
    """The newest ``n`` events per source (exact spelling), ignored ones included."""
    return top_rows(webhook_log, ["source"],
                    [F.col("received_at").desc_nulls_last(), F.col("event_id").desc()],
                    "recent_rank", n).select(
        "source", "event_id", "status", "action", "record_id", "matched_by", "detail",
        "received_at", "recent_rank")


def rotation_summary(rotation_log: DataFrame) -> DataFrame:
    """Last run time and total logged rows over the whole rotation log."""
    return rotation_log.agg(F.max("created_at").alias("last_run_at"),
                            F.count(F.lit(1)).cast("bigint").alias("logged_rows"))


def review_backlog(entries: DataFrame) -> DataFrame:
    """Per list: entries, and entries whose status is exactly 'New'."""
    return (entries.groupBy("list_slug")
            .agg(F.count(F.lit(1)).cast("bigint").alias("entries"),
                 F.count_if(F.col("status") == "New").cast("bigint").alias("new_entries")))


def webhook_daily_status(webhook_log: DataFrame) -> DataFrame:
    """Per webhook source and UTC day: events in total and by status.

    Spellings of a source that differ only in case or surrounding space are
    one source here, so a trend is not split. A feed that goes quiet shows as
    missing days, a failing one as a rising error count; statuses other than
    ok, ignored and error count only in ``events``.
    """
    source = F.lower(strip("source"))
    day = F.to_date(F.to_utc_timestamp("received_at", F.current_timezone()))
    return (webhook_log.groupBy(source.alias("source"), day.alias("day"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("events"),
                 F.count_if(F.col("status") == "ok").cast("bigint").alias("ok"),
                 F.count_if(F.col("status") == "ignored").cast("bigint").alias("ignored"),
                 F.count_if(F.col("status") == "error").cast("bigint").alias("errors"),
                 F.count_if(F.col("status").isNull()).cast("bigint").alias("no_status")))


def rotation_history(rotation_log: DataFrame) -> DataFrame:
    """Per run day, channel and action: logged rows, distinct people and repeated rows.

    A same-day rerun logs an action again; ``repeats`` (rows minus people)
    shows how often that happened.
    """
    return (rotation_log.groupBy("run_date", "channel", "action")
            .agg(F.count(F.lit(1)).alias("logged_rows"), F.count_distinct("record_id").alias("people"))
            .select("run_date", "channel", "action", F.col("logged_rows").cast("bigint").alias("logged_rows"),
                    F.col("people").cast("bigint").alias("people"),
                    (F.col("logged_rows") - F.col("people")).cast("bigint").alias("repeats")))

# What makes two envelopes the same request: the route, how the body is encoded,
# the query string's form name and the body text itself.
REQUEST_IDENTITY = ("route", "content_type", "query_form")


def decision_reasons(webhook_log: DataFrame) -> DataFrame:
    """Per source and week: how webhook events ended, by status and action, and the share of each.

    Spellings of a source that differ in case or outer white space are one. Events are counted before the shares are taken.
    """
    day = utc_date(F.col("received_at"), webhook_log.sparkSession)
    ends = (webhook_log.groupBy(F.lower(strip("source")).alias("source"), F.date_trunc("week", day).cast("date").alias("week_start"), "status", "action")
            .agg(F.count(F.lit(1)).alias("events"), F.max("received_at").alias("last_event_at")))
    total = F.sum("events").over(Window.partitionBy("source", "week_start"))
    return ends.select("source", "week_start", "status", "action", "events", (F.col("events") / total).alias("share"), "last_event_at")


def webhook_redeliveries(envelopes: DataFrame) -> DataFrame:
    """Envelopes that repeat an earlier request of the same route under a new event_id.

    Each repeat is listed with the request's first delivery (earliest
    ``received_at``, then lowest ``event_id``), the delay since it in seconds
    and how many times the request arrived in all. Blank bodies carry no
    request and are left out. The first delivery is a mergeable minimum per
    request, combined map-side, so a body sent thousands of times is never
    gathered into one task; the repeats then join to one row per request.
    """
    keyed = (envelopes.where(~is_blank(F.col("body")))
             .select("event_id", "received_at", *REQUEST_IDENTITY,
                     F.sha2(F.col("body"), 256).alias("body_sha256")))
    keys = list(REQUEST_IDENTITY) + ["body_sha256"]
    firsts = (keyed.groupBy(*keys)
              .agg(F.min(F.struct("received_at", "event_id")).alias("_first"),
                   F.count(F.lit(1)).alias("deliveries"))
              .where(F.col("deliveries") > 1))
    f = firsts.select(*[F.col(k).alias(f"_f_{k}") for k in keys], "_first", "deliveries")
    cond = None
    for k in keys:
        eq = F.col(k).eqNullSafe(F.col(f"_f_{k}"))
        cond = eq if cond is None else cond & eq
    j = keyed.join(f, cond, "inner").where(F.col("event_id") != F.col("_first.event_id"))
    delay = (F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("_first.received_at"))) / F.lit(1e6)
    return j.select("event_id", "route", "received_at",
                    F.col("_first.event_id").alias("first_event_id"),
                    F.col("_first.received_at").alias("first_received_at"),
                    delay.cast("double").alias("delay_seconds"),
                    F.col("deliveries").cast("bigint").alias("deliveries"))


DECISION_REASONS_SQL = f"""
WITH l AS (SELECT lower({strip_sql("source")}) AS source, CAST(date_trunc('week', received_at) AS DATE) AS week_start, status, action, received_at
           FROM webhook_log)
SELECT source, week_start, status, action, count(*) AS events,
       count(*) / sum(count(*)) OVER (PARTITION BY source, week_start) AS share, max(received_at) AS last_event_at
FROM l GROUP BY source, week_start, status, action
"""

WEBHOOK_HEALTH_SQL = """
WITH s(source) AS (VALUES ('marketing_tags'), ('form_fill'), ('sequencer'), ('call_outcomes'))
SELECT s.source, max(w.received_at) AS last_event_at,
       max(w.received_at) FILTER (WHERE w.status = 'ok') AS last_ok_at,
       CAST(count(w.event_id) AS BIGINT) AS events_total,
       CAST(count(w.event_id) FILTER (WHERE w.received_at > TIMESTAMPTZ '2025-12-25 00:00:00+00') AS BIGINT) AS events_7d
FROM s LEFT JOIN webhook_log w ON w.source = s.source GROUP BY s.source
"""

RECENT_WEBHOOK_EVENTS_SQL = """
SELECT * FROM (
  SELECT source, event_id, status, action, record_id, matched_by, detail, received_at,
         CAST(row_number() OVER (PARTITION BY source ORDER BY received_at DESC, event_id DESC) AS BIGINT) AS recent_rank
  FROM webhook_log) WHERE recent_rank <= 10
"""

ROTATION_SUMMARY_SQL = """
SELECT max(created_at) AS last_run_at, CAST(count(*) AS BIGINT) AS logged_rows FROM rotation_log
"""

REVIEW_BACKLOG_SQL = """
SELECT list_slug, CAST(count(*) AS BIGINT) AS entries,
       CAST(count(*) FILTER (WHERE status = 'New') AS BIGINT) AS new_entries
FROM list_entries GROUP BY list_slug
"""

REDACT_LOGS_SQL = """
SELECT event_id, regexp_replace(coalesce(detail, ''),
  '(?i)sk-ant-[\\w-]+|md_[\\w-]{16,}|Bearer\\s+[\\w.=-]+', '[REDACTED]', 'g') AS detail
FROM webhook_log
"""

WEBHOOK_REDELIVERIES_SQL = """
WITH e AS (
  SELECT event_id, received_at, route, content_type, query_form, sha256(body) AS h
  FROM webhook_envelopes WHERE NOT regexp_full_match(coalesce(body, ''), '\\s*')),
f AS (
  SELECT route, content_type, query_form, h, arg_min(event_id, (received_at, event_id)) AS first_event_id,
         min(received_at) AS first_received_at, count(*) AS deliveries
  FROM e GROUP BY ALL HAVING count(*) > 1)
SELECT e.event_id, e.route, e.received_at, f.first_event_id, f.first_received_at,
       CAST((epoch_us(e.received_at) - epoch_us(f.first_received_at)) / 1e6 AS DOUBLE) AS delay_seconds,
       CAST(f.deliveries AS BIGINT) AS deliveries
FROM e JOIN f ON e.route IS NOT DISTINCT FROM f.route AND e.content_type IS NOT DISTINCT FROM f.content_type
  AND e.query_form IS NOT DISTINCT FROM f.query_form AND e.h = f.h
WHERE e.event_id <> f.first_event_id
"""

WEBHOOK_DAILY_STATUS_SQL = """
SELECT lower(trim(source)) AS source, CAST(timezone('UTC', received_at) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE status = 'ok') AS BIGINT) AS ok,
       CAST(count(*) FILTER (WHERE status = 'ignored') AS BIGINT) AS ignored,
       CAST(count(*) FILTER (WHERE status = 'error') AS BIGINT) AS errors,
       CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS no_status
FROM webhook_log GROUP BY ALL
"""

ROTATION_HISTORY_SQL = """
SELECT run_date, channel, action, CAST(count(*) AS BIGINT) AS logged_rows,
       CAST(count(DISTINCT record_id) AS BIGINT) AS people,
       CAST(count(*) - count(DISTINCT record_id) AS BIGINT) AS repeats
FROM rotation_log GROUP BY ALL
"""
