"""The daily channel rotation: evict stale marketing contacts, size each channel, refill it.

Stages pass DataFrames to each other in order, so a later stage sees the
earlier stage's choices (a marketing push leaves the sequencer pool). Every
cut is bounded by a channel's headroom, a two-row aggregate read once per
run; ``first_rows`` takes a bounded top-k for ordinary headroom and numbers
rows distributed (no task holding the cut) when headroom is very large.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnflow.functions.joins import BROADCAST_ROWS, broadcast_bounded
from cairnflow.functions.ranking import first_rows
from cairnflow.functions.text import blank_sql, is_blank, norm_email, strip_sql
from cairnflow.functions.time import as_date
from cairnflow.settings import RUN_DATE, ChannelSettings

MARKETING = "marketing"
SEQUENCER = "sequencer"
CHANNEL_FLAGS = {MARKETING: "active_marketing_contact", SEQUENCER: "active_cold_outreach_contact"}
INTAKE_LIST = "intake"
MARKETING_LIST = "marketing_targets"
LEAD_CHUNK = 400


def _true(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(False))


def _oldest_first() -> list[Column]:
    return [F.col("created_at").asc_nulls_last(), F.col("record_id").asc()]


def logged_today(rotation_log: DataFrame, run_date, channel: str | None = None,
                 action: str | None = None) -> DataFrame:
    """Distinct (record_id, channel, action) logged on ``run_date`` (a partition filter)."""
    log = rotation_log.where(F.col("run_date") == F.lit(as_date(run_date)))
    if channel:
        log = log.where(F.col("channel") == channel)
    if action:
        log = log.where(F.col("action") == action)
    return log.select("record_id", "channel", "action").distinct()


def skip_processed(actions: DataFrame, rotation_log: DataFrame, run_date=RUN_DATE) -> DataFrame:
    """Planned (record_id, channel, action) rows not already logged on the run date."""
    return actions.join(logged_today(rotation_log, run_date), ["record_id", "channel", "action"], "left_anti")


def stale_contacts(people: DataFrame, run_date=RUN_DATE, stale_days: int = 45) -> DataFrame:
    """Marketing contacts still In Outreach whose path changed more than ``stale_days`` ago."""
    cutoff = F.date_sub(F.lit(as_date(run_date)), stale_days)
    return (people.where(_true("active_marketing_contact") & (F.col("prospect_path") == "In Outreach") &
                         (F.col("last_path_change_date") < cutoff))
            .select("record_id", "email", "channel_contact_id", "last_path_change_date"))


def evict_stale_marketing(people: DataFrame, rotation_log: DataFrame, run_date=RUN_DATE,
                          stale_days: int = 45) -> DataFrame:
    """Today's evictions with their person changes; untag when the channel id is known."""
    stale = stale_contacts(people, run_date, stale_days)
    done = logged_today(rotation_log, run_date, MARKETING, "evict").select("record_id")
    e = stale.join(done, "record_id", "left_anti")
    return e.select("record_id", F.lit("Cold/Retry Pending").alias("prospect_path"),
                    F.lit(False).alias("active_marketing_contact"),
                    F.lit(as_date(run_date)).alias("last_path_change_date"),
                    (~is_blank(F.col("channel_contact_id"))).alias("untag"),
                    "email", "channel_contact_id")


def channel_headroom(people: DataFrame, rotation_log: DataFrame, run_date=RUN_DATE,
                     settings: ChannelSettings = ChannelSettings()) -> DataFrame:
    """Capacity, active count and headroom of both channels, in one pass over people."""
    cutoff = F.date_sub(F.lit(as_date(run_date)), settings.stale_days)
    done = logged_today(rotation_log, run_date, MARKETING, "evict").select(F.col("record_id").alias("_done"))
    p = people.select("record_id", "active_marketing_contact", "active_cold_outreach_contact",
                      "prospect_path", "last_path_change_date")
    p = p.join(done, p["record_id"] == done["_done"], "left")
    evicted = (_true("active_marketing_contact") & (F.col("prospect_path") == "In Outreach") &
               (F.col("last_path_change_date") < cutoff) & F.col("_done").isNull())
    totals = p.agg(F.count(F.lit(1)).alias("n"),
                   F.count_if(_true("active_marketing_contact")).alias("mkt"),
                   F.count_if(evicted).alias("evicted"),
                   F.count_if(_true("active_cold_outreach_contact")).alias("cold"))
    mkt_cap = (F.lit(settings.marketing_cap) if settings.marketing_cap is not None
               else F.floor(F.col("n") / settings.marketing_cap_divisor))
    per_day = (F.lit(settings.sequencer_per_day) if settings.sequencer_per_day is not None
               else F.floor(F.col("n") / settings.sequencer_daily_divisor))
    rows = F.array(
        F.struct(F.lit(MARKETING).alias("channel"), mkt_cap.cast("bigint").alias("capacity"),
                 (F.col("mkt") - F.col("evicted")).cast("bigint").alias("active")),
        F.struct(F.lit(SEQUENCER).alias("channel"), (per_day * settings.sequence_days).cast("bigint").alias("capacity"),
                 F.col("cold").cast("bigint").alias("active")))
    return (totals.select(F.inline(rows))
            .withColumn("headroom", F.greatest(F.lit(0), F.col("capacity") - F.col("active")).cast("bigint")))


def _suppressed() -> Column:
    return F.coalesce(F.col("suppression") == "Unsubscribed", F.lit(False)) | _true("do_not_migrate")


def headroom_values(headroom: DataFrame | dict) -> dict[str, int]:
    """Channel -> headroom as plain numbers (the headroom table has one row per channel)."""
    if isinstance(headroom, dict):
        return headroom
    return {r["channel"]: int(r["headroom"]) for r in headroom.select("channel", "headroom").collect()}


def pool_candidates(people: DataFrame, channel: str, exclude_suppressed: bool = True) -> DataFrame:
    """Never-contacted people not yet flagged for ``channel``."""
    cond = (F.col("prospect_path") == "Never Contacted") & ~_true(CHANNEL_FLAGS[channel])
    if exclude_suppressed:
        cond = cond & ~_suppressed()
    return people.where(cond).select("record_id", "created_at", F.lit(channel).alias("channel"))


def channel_pool(people: DataFrame, channel: str, n: int, exclude_suppressed: bool = True,
                 exclude: DataFrame | None = None) -> DataFrame:
    """The oldest ``n`` pool people of one channel, ``pool_rank`` from 1.

    ``exclude`` (record_id) removes people before the cut, for example those
    an earlier stage of the same run already pushed elsewhere.
    """
    cands = pool_candidates(people, channel, exclude_suppressed)
    if exclude is not None:
        cands = cands.join(exclude.select("record_id"), "record_id", "left_anti")
    return first_rows(cands, _oldest_first(), n, "pool_rank").select("channel", "record_id", "pool_rank")


def never_contacted_pool(people: DataFrame, headroom: DataFrame | dict,
                         exclude_suppressed: bool = True) -> DataFrame:
    """The oldest pool people per channel, up to that channel's headroom (``pool_rank`` from 1)."""
    h = headroom_values(headroom)
    return (channel_pool(people, MARKETING, h.get(MARKETING, 0), exclude_suppressed)
            .unionByName(channel_pool(people, SEQUENCER, h.get(SEQUENCER, 0), exclude_suppressed)))


def triage_intake(entries: DataFrame, people: DataFrame, headroom: DataFrame | dict) -> DataFrame:
    """Sort intake entries into drop, hold_suppressed, hold_no_email, push and defer.

    Eligible entries are taken in (created_at, entry_id) order; the first
    ``headroom`` of them are pushed. With no sequencer headroom nothing is triaged.
    """
    h = headroom_values(headroom).get(SEQUENCER, 0)
    p = people.select(F.col("record_id").alias("_pid"), "active_cold_outreach_contact", "do_not_migrate", "email")
    e = entries.where(F.col("list_slug") == INTAKE_LIST).select("entry_id", "parent_record_id", "created_at")
    j = e.join(p, e["parent_record_id"] == p["_pid"], "inner")
    if h <= 0:
        return j.select("entry_id", F.col("parent_record_id").alias("record_id"),
                        F.lit(None).cast("string").alias("disposition"), "created_at").where(F.lit(False))
    kind = (F.when(_true("active_cold_outreach_contact"), F.lit("drop"))
            .when(_true("do_not_migrate"), F.lit("hold_suppressed"))
            .when(is_blank(F.col("email")), F.lit("hold_no_email")))
    j = j.withColumn("_kind", kind)
    eligible = j.where(F.col("_kind").isNull())
    pushed = first_rows(eligible, [F.col("created_at").asc_nulls_last(), F.col("entry_id").asc()], h, "_n")
    pushed = pushed.select("entry_id", "parent_record_id", "created_at", F.lit("push").alias("_kind"))
    deferred = (eligible.join(pushed.select("entry_id"), "entry_id", "left_anti")
                .select("entry_id", "parent_record_id", "created_at", F.lit("defer").alias("_kind")))
    held = j.where(F.col("_kind").isNotNull()).select("entry_id", "parent_record_id", "created_at", "_kind")
    return pushed.unionByName(deferred).unionByName(held).select(
        "entry_id", F.col("parent_record_id").alias("record_id"), F.col("_kind").alias("disposition"), "created_at")


def _drop_unsendable(df: DataFrame, people: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Rows of ``df`` whose person has an email. With a small proven bound on ``df``
    it is broadcast into people (record ids are unique there), so people is not shuffled."""
    ok = people.where(~is_blank(F.col("email"))).select("record_id")
    if max_rows is not None and max_rows <= BROADCAST_ROWS:
        return broadcast_bounded(df, max_rows).join(ok, "record_id", "inner")
    return df.join(ok, "record_id", "left_semi")


def marketing_push_set(people: DataFrame, rotation_log: DataFrame, headroom: DataFrame | dict,
                       run_date=RUN_DATE, exclude_suppressed: bool = True) -> DataFrame:
    """Marketing pushes: the pool cut to headroom, minus today's pushes and people without email."""
    n = headroom_values(headroom).get(MARKETING, 0)
    pool = channel_pool(people, MARKETING, n, exclude_suppressed)
    pool = pool.join(logged_today(rotation_log, run_date, MARKETING, "push").select("record_id"),
                     "record_id", "left_anti")
    pool = _drop_unsendable(pool, people, max(n, 0))
    ranked = first_rows(pool.select("record_id", "pool_rank"), [F.col("pool_rank").asc()], n, "push_rank")
    p = people.select("record_id", "email")
    return broadcast_bounded(ranked, max(n, 0)).join(p, "record_id").select("record_id", "email", "push_rank")


def sequencer_push_set(people: DataFrame, rotation_log: DataFrame, headroom: DataFrame | dict,
                       triage: DataFrame, run_date=RUN_DATE, exclude_suppressed: bool = True,
                       exclude: DataFrame | None = None) -> DataFrame:
    """Sequencer pushes: intake pushes first, then the oldest pool, within headroom.

    The pool is cut to headroom minus the intake push count before intake
    people, today's logged pushes and people without email are removed, so
    the set can under-fill (the shortfall is headroom minus rows).
    """
    h = headroom_values(headroom).get(SEQUENCER, 0)
    pushes = triage.where(F.col("disposition") == "push")
    k = pushes.count()
    intake = (pushes.groupBy("record_id")
              .agg(F.min(F.struct(F.col("created_at").isNull().alias("k0"), F.col("created_at").alias("k1"),
                                  F.col("entry_id").alias("k2"))).alias("_o"))
              .select("record_id", F.lit(0).alias("_src"), "_o"))
    pool = channel_pool(people, SEQUENCER, h - k, exclude_suppressed, exclude)
    pool = pool.join(intake.select("record_id"), "record_id", "left_anti")
    pool = pool.select("record_id", F.lit(1).alias("_src"),
                       F.struct(F.lit(False).alias("k0"), F.lit(None).cast("timestamp").alias("k1"),
                                F.format_string("%020d", F.col("pool_rank")).alias("k2")).alias("_o"))
    both = intake.unionByName(pool)
    both = both.join(logged_today(rotation_log, run_date, SEQUENCER, "push").select("record_id"),
                     "record_id", "left_anti")
    both = _drop_unsendable(both, people, max(h, 0))
    ranked = first_rows(both, [F.col("_src").asc(), F.col("_o").asc()], max(h, 0), "push_rank")
    return ranked.select("record_id", F.when(F.col("_src") == 0, F.lit("intake")).otherwise(F.lit("pool"))
                         .alias("source"), "push_rank")


def push_patches(pushes: DataFrame, channel: str, run_date=RUN_DATE) -> DataFrame:
    """Person changes for pushed people: In Outreach, the channel flag set, dated the run date."""
    return pushes.select("record_id", F.lit("In Outreach").alias("prospect_path"),
                         F.lit(True).alias(CHANNEL_FLAGS[channel]),
                         F.lit(as_date(run_date)).alias("last_path_change_date"))


def intake_removals(triage: DataFrame, sequencer_pushes: DataFrame) -> DataFrame:
    """Intake entry ids leaving the list: triaged for a push and actually pushed."""
    return (triage.where(F.col("disposition") == "push")
            .join(sequencer_pushes.select("record_id"), "record_id", "left_semi")
            .select("entry_id"))


def intake_aging(entries: DataFrame, people: DataFrame, triage: DataFrame,
                 sequencer_pushes: DataFrame, run_date=RUN_DATE) -> DataFrame:
    """Every intake entry still on the list after today's run, how long it has waited and why.

    ``reason`` is the triage disposition (``drop``, ``hold_suppressed``,
    ``hold_no_email``, ``defer``), ``push_skipped`` for a triaged push that the
    push set left out (already pushed today, or no sendable address),
    ``no_parent`` and ``unknown_person`` for entries the triage cannot read,
    and ``not_triaged`` when the sequencer had no headroom. ``days_waiting``
    counts calendar days from the entry's creation to the run date.
    """
    e = entries.where(F.col("list_slug") == INTAKE_LIST).select("entry_id", "parent_record_id", "created_at")
    e = e.join(intake_removals(triage, sequencer_pushes), "entry_id", "left_anti")
    t = triage.select("entry_id", "disposition")
    known = people.select(F.col("record_id").alias("_pid"), F.lit(True).alias("_known"))
    j = (e.join(t, "entry_id", "left")
         .join(known, F.col("parent_record_id") == F.col("_pid"), "left"))
    reason = (F.when(F.col("disposition") == "push", F.lit("push_skipped"))
              .when(F.col("disposition").isNotNull(), F.col("disposition"))
              .when(F.col("parent_record_id").isNull(), F.lit("no_parent"))
              .when(F.col("_known").isNull(), F.lit("unknown_person"))
              .otherwise(F.lit("not_triaged")))
    day = F.to_date(F.to_utc_timestamp("created_at", F.current_timezone()))
    return j.select("entry_id", F.col("parent_record_id").alias("record_id"), "created_at",
                    F.datediff(F.lit(as_date(run_date)), day).alias("days_waiting"),
                    reason.alias("reason"))

def apply_list_changes(entries: DataFrame, triage: DataFrame, sequencer_pushes: DataFrame,
                       marketing_pushes: DataFrame, run_date=RUN_DATE) -> DataFrame:
    """List entries after removing pushed intake entries and adding marketing pushes to their list."""
    removals = intake_removals(triage, sequencer_pushes)
    kept = entries.join(removals, "entry_id", "left_anti").select("entry_id", "list_slug", "parent_record_id")
    members = entries.where(F.col("list_slug") == MARKETING_LIST).select(F.col("parent_record_id").alias("record_id"))
    new = marketing_pushes.select("record_id").distinct().join(members, "record_id", "left_anti")
    new = new.select(
        F.concat(F.lit("mt-"), F.sha2(F.concat_ws("|", F.col("record_id"), F.lit(str(as_date(run_date)))), 256)
                 .substr(1, 32)).alias("entry_id"),
        F.lit(MARKETING_LIST).alias("list_slug"), F.col("record_id").alias("parent_record_id"))
    return kept.unionByName(new)


def lead_chunks(pushes: DataFrame, people: DataFrame, size: int = LEAD_CHUNK,
                max_pushes: int | None = None) -> DataFrame:
    """Sequencer pushes packed in push order into upload chunks of ``size`` leads.

    ``max_pushes`` is a proven bound on the pushes (the sequencer headroom).
    """
    p = people.select("record_id", "email", "first_name", "last_name")
    j = broadcast_bounded(pushes, max_pushes).join(p, "record_id")
    return j.select("record_id",
                    F.floor((F.col("push_rank") - 1) / size).cast("bigint").alias("chunk_no"),
                    (F.pmod(F.col("push_rank") - 1, F.lit(size)) + 1).cast("bigint").alias("pos_in_chunk"),
                    "email", F.coalesce("first_name", F.lit("")).alias("first_name"),
                    F.coalesce("last_name", F.lit("")).alias("last_name"))


def lead_chunk_bodies(chunks: DataFrame) -> DataFrame:
    """One upload body per chunk: {"lead_list": [...]} in chunk order."""
    lead = F.struct(F.col("pos_in_chunk"), F.col("email"), F.col("first_name"), F.col("last_name"),
                    F.struct(F.col("record_id").alias("crm_record_id")).alias("custom_fields"))
    return (chunks.groupBy("chunk_no").agg(F.sort_array(F.collect_list(lead)).alias("leads"))
            .select("chunk_no", F.to_json(F.struct(F.transform("leads", lambda x: x.dropFields("pos_in_chunk"))
                                                   .alias("lead_list"))).alias("body")))


def marketing_actions(pushes: DataFrame, evictions: DataFrame) -> DataFrame:
    """Ordered channel actions: upsert, tag and list-add per push; untag per eviction with an id."""
    steps = F.array(*[F.struct(F.lit(i).alias("seq"), F.lit(a).alias("action"))
                      for i, a in [(1, "upsert_contact"), (2, "add_tag"), (3, "add_to_list")]])
    push_rows = pushes.select("record_id", "email", F.inline(steps),
                              F.lit(None).cast("string").alias("channel_contact_id"))
    untag = evictions.where(F.col("untag")).select("record_id", "email", F.lit(1).alias("seq"),
                                                   F.lit("remove_tag").alias("action"), "channel_contact_id")
    return push_rows.unionByName(untag).select("record_id", F.col("seq").cast("int").alias("seq"), "action",
                                               "email", "channel_contact_id")


def resolve_channel_contacts(evictions: DataFrame, channel_contacts: DataFrame) -> DataFrame:
    """Each evicted person's channel contact id: mirrored id first, else first match by email."""
    idx = (channel_contacts.where(F.col("channel_contact_id").isNotNull())
           .select(norm_email("email").alias("_e"), "channel_contact_id")
           .where(F.col("_e").isNotNull())
           .groupBy("_e").agg(F.min("channel_contact_id").alias("_by_email")))
    j = evictions.withColumn("_k", norm_email("email")).join(idx, F.col("_k") == F.col("_e"), "left")
    resolved = F.coalesce(F.when(~is_blank(F.col("channel_contact_id")), F.col("channel_contact_id")),
                          F.col("_by_email"))
    how = (F.when(~is_blank(F.col("channel_contact_id")), F.lit("mirrored"))
           .when(F.col("_by_email").isNotNull(), F.lit("email")).otherwise(F.lit("unresolved")))
    return j.select("record_id", "email", resolved.alias("channel_contact_id"), how.alias("resolved_by"))


# Reference SQL (DuckDB) for the rotation's first steps with the default settings, used by the tests.
_RUN = f"DATE '{as_date(RUN_DATE)}'"
_STALE_BEFORE = f"DATE '{as_date(RUN_DATE) - dt.timedelta(days=ChannelSettings().stale_days)}'"

STALE_CONTACTS_SQL = f"""
SELECT record_id, email, channel_contact_id, last_path_change_date FROM people
WHERE active_marketing_contact AND prospect_path = 'In Outreach' AND last_path_change_date < {_STALE_BEFORE}
"""

_EVICTED_CTE = f"""
done AS (SELECT DISTINCT record_id FROM rotation_log
         WHERE run_date = {_RUN} AND channel = 'marketing' AND action = 'evict'),
ev AS (SELECT record_id, channel_contact_id FROM ({STALE_CONTACTS_SQL})
       WHERE record_id NOT IN (SELECT record_id FROM done))
"""

EVICT_STALE_MARKETING_SQL = f"""WITH {_EVICTED_CTE}
SELECT record_id, 'Cold/Retry Pending' AS prospect_path, false AS active_marketing_contact,
       {_RUN} AS last_path_change_date, NOT {blank_sql("channel_contact_id")} AS untag
FROM ev"""

SKIP_PROCESSED_SQL = f"""
SELECT p.record_id, c.channel, 'push' AS action
FROM people p, (VALUES ('marketing'), ('sequencer')) c(channel)
WHERE p.prospect_path = 'Never Contacted'
  AND NOT EXISTS (SELECT 1 FROM rotation_log l WHERE l.record_id = p.record_id AND l.channel = c.channel
                  AND l.action = 'push' AND l.run_date = {_RUN})
"""

_HEADROOM_CTE = f"""{_EVICTED_CTE},
t AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE active_marketing_contact) AS mkt,
             (SELECT count(*) FROM ev) AS evicted,
             count(*) FILTER (WHERE active_cold_outreach_contact) AS cold
      FROM people),
h AS (SELECT 'marketing' AS channel, CAST(floor(n / 5) AS BIGINT) AS capacity, CAST(mkt - evicted AS BIGINT) AS active FROM t
      UNION ALL
      SELECT 'sequencer', CAST(floor(n / 30) * 10 AS BIGINT), CAST(cold AS BIGINT) FROM t),
hr AS (SELECT channel, capacity, active, CAST(greatest(0, capacity - active) AS BIGINT) AS headroom FROM h)
"""

CHANNEL_HEADROOM_SQL = f"WITH {_HEADROOM_CTE} SELECT * FROM hr"

_POOL_CTE = f"""
pool AS (
  SELECT c.channel, p.record_id,
         row_number() OVER (PARTITION BY c.channel ORDER BY p.created_at ASC NULLS LAST, p.record_id) AS pool_rank
  FROM people p, (VALUES ('marketing'), ('sequencer')) c(channel)
  WHERE p.prospect_path = 'Never Contacted'
    AND NOT coalesce(CASE c.channel WHEN 'marketing' THEN p.active_marketing_contact
                                    ELSE p.active_cold_outreach_contact END, false)
    AND NOT coalesce(p.suppression = 'Unsubscribed', false) AND NOT coalesce(p.do_not_migrate, false))
"""

NEVER_CONTACTED_POOL_SQL = f"""WITH {_HEADROOM_CTE}, {_POOL_CTE}
SELECT pool.channel, pool.record_id, CAST(pool.pool_rank AS BIGINT) AS pool_rank
FROM pool JOIN hr ON hr.channel = pool.channel WHERE pool.pool_rank <= hr.headroom"""

_TRIAGE_CTE = f"""
hs AS (SELECT headroom FROM hr WHERE channel = 'sequencer'),
intake AS (
  SELECT e.entry_id, e.parent_record_id AS record_id, e.created_at,
         CASE WHEN coalesce(p.active_cold_outreach_contact, false) THEN 'drop'
              WHEN coalesce(p.do_not_migrate, false) THEN 'hold_suppressed'
              WHEN {blank_sql("p.email")} THEN 'hold_no_email' END AS kind
  FROM list_entries e JOIN people p ON p.record_id = e.parent_record_id
  WHERE e.list_slug = 'intake'),
numbered AS (SELECT *, row_number() OVER (ORDER BY created_at ASC NULLS LAST, entry_id) AS k
             FROM intake WHERE kind IS NULL),
triage AS (
  SELECT entry_id, record_id, kind AS disposition, NULL AS k FROM intake, hs WHERE kind IS NOT NULL AND hs.headroom > 0
  UNION ALL
  SELECT entry_id, record_id, CASE WHEN k <= hs.headroom THEN 'push' ELSE 'defer' END, k
  FROM numbered, hs WHERE hs.headroom > 0)
"""

TRIAGE_INTAKE_SQL = f"WITH {_HEADROOM_CTE}, {_TRIAGE_CTE} SELECT entry_id, record_id, disposition FROM triage"

def _sequencer_cte(pool: str) -> str:
    """The sequencer push set over triage and a ranked pool table named ``pool``."""
    return f"""
pushed_entries AS (SELECT record_id, k FROM triage WHERE disposition = 'push'),
from_intake AS (SELECT record_id, 0 AS src, min(k) AS o FROM pushed_entries GROUP BY record_id),
from_pool AS (
  SELECT {pool}.record_id, 1 AS src, {pool}.pool_rank AS o FROM {pool}, hs
  WHERE {pool}.channel = 'sequencer' AND {pool}.pool_rank <= hs.headroom - (SELECT count(*) FROM pushed_entries)
    AND {pool}.record_id NOT IN (SELECT record_id FROM from_intake)),
seq_ok AS (
  SELECT b.* FROM (SELECT * FROM from_intake UNION ALL SELECT * FROM from_pool) b
  JOIN people p ON p.record_id = b.record_id
  WHERE NOT {blank_sql("p.email")}
    AND NOT EXISTS (SELECT 1 FROM rotation_log l WHERE l.record_id = b.record_id AND l.channel = 'sequencer'
                    AND l.action = 'push' AND l.run_date = {_RUN})),
seq AS (
  SELECT record_id, CASE WHEN src = 0 THEN 'intake' ELSE 'pool' END AS source,
         CAST(row_number() OVER (ORDER BY src, o) AS BIGINT) AS push_rank
  FROM seq_ok)
"""


_SEQUENCER_CTE = _sequencer_cte("pool")

SEQUENCER_PUSH_SET_SQL = f"WITH {_HEADROOM_CTE}, {_POOL_CTE}, {_TRIAGE_CTE}, {_SEQUENCER_CTE} SELECT * FROM seq"

EXPORT_LEAD_CHUNKS_SQL = f"""WITH {_HEADROOM_CTE}, {_POOL_CTE}, {_TRIAGE_CTE}, {_SEQUENCER_CTE}
SELECT s.record_id, CAST((s.push_rank - 1) // {LEAD_CHUNK} AS BIGINT) AS chunk_no,
       CAST((s.push_rank - 1) % {LEAD_CHUNK} + 1 AS BIGINT) AS pos_in_chunk, p.email,
       coalesce(p.first_name, '') AS first_name, coalesce(p.last_name, '') AS last_name
FROM seq s JOIN people p ON p.record_id = s.record_id"""

_MARKETING_CTE = f"""
mkt_cut AS (SELECT pool.record_id, pool.pool_rank FROM pool JOIN hr ON hr.channel = pool.channel
            WHERE pool.channel = 'marketing' AND pool.pool_rank <= hr.headroom),
mkt AS (
  SELECT m.record_id, p.email, CAST(row_number() OVER (ORDER BY m.pool_rank) AS BIGINT) AS push_rank
  FROM mkt_cut m JOIN people p ON p.record_id = m.record_id
  WHERE NOT {blank_sql("p.email")}
    AND NOT EXISTS (SELECT 1 FROM rotation_log l WHERE l.record_id = m.record_id AND l.channel = 'marketing'
                    AND l.action = 'push' AND l.run_date = {_RUN}))
"""

MARKETING_PUSH_SET_SQL = f"WITH {_HEADROOM_CTE}, {_POOL_CTE}, {_MARKETING_CTE} SELECT * FROM mkt"

EXPORT_MARKETING_ACTIONS_SQL = f"""WITH {_HEADROOM_CTE}, {_POOL_CTE}, {_MARKETING_CTE}
SELECT mkt.record_id, CAST(a.seq AS INTEGER) AS seq, a.action, mkt.email, CAST(NULL AS VARCHAR) AS channel_contact_id
FROM mkt, (VALUES (1, 'upsert_contact'), (2, 'add_tag'), (3, 'add_to_list')) a(seq, action)
UNION ALL
SELECT ev.record_id, 1, 'remove_tag', p.email, ev.channel_contact_id
FROM ev JOIN people p ON p.record_id = ev.record_id
WHERE NOT {blank_sql("ev.channel_contact_id")}"""

# The daily plan: the sequencer pool is ranked again without the people pushed to marketing,
# in this run or logged as such earlier on the run date (they are no longer never-contacted).
_DAILY_CTE = f"""{_HEADROOM_CTE}, {_POOL_CTE}, {_MARKETING_CTE}, {_TRIAGE_CTE},
seq_pool AS (
  SELECT 'sequencer' AS channel, p.record_id,
         row_number() OVER (ORDER BY p.created_at ASC NULLS LAST, p.record_id) AS pool_rank
  FROM people p
  WHERE p.prospect_path = 'Never Contacted' AND NOT coalesce(p.active_cold_outreach_contact, false)
    AND NOT coalesce(p.suppression = 'Unsubscribed', false) AND NOT coalesce(p.do_not_migrate, false)
    AND p.record_id NOT IN (SELECT record_id FROM mkt)
    AND p.record_id NOT IN (SELECT record_id FROM rotation_log
                            WHERE channel = 'marketing' AND action = 'push' AND run_date = {_RUN})),
{_sequencer_cte("seq_pool")}"""

DAILY_ROTATION_SQL = f"""WITH {_DAILY_CTE}
SELECT record_id, 'marketing' AS channel, 'evict' AS action FROM ev
UNION SELECT record_id, 'marketing', 'push' FROM mkt
UNION SELECT record_id, 'sequencer', 'push' FROM seq
UNION SELECT record_id, 'sequencer', disposition FROM triage WHERE disposition <> 'push'"""

ROTATION_SHORTFALL_SQL = f"""WITH {_DAILY_CTE},
pushed AS (SELECT 'marketing' AS channel, count(*) AS n FROM mkt
           UNION ALL SELECT 'sequencer', count(*) FROM seq)
SELECT hr.channel, hr.headroom, CAST(coalesce(pushed.n, 0) AS BIGINT) AS pushed,
       CAST(greatest(0, hr.headroom - coalesce(pushed.n, 0)) AS BIGINT) AS shortfall
FROM hr LEFT JOIN pushed ON pushed.channel = hr.channel"""

INTAKE_AGING_SQL = f"""WITH {_DAILY_CTE},
removed AS (SELECT entry_id FROM triage WHERE disposition = 'push' AND record_id IN (SELECT record_id FROM seq)),
still AS (SELECT entry_id, parent_record_id, created_at FROM list_entries
          WHERE list_slug = 'intake' AND entry_id NOT IN (SELECT entry_id FROM removed))
SELECT s.entry_id, s.parent_record_id AS record_id, s.created_at,
       CAST({_RUN} - CAST(timezone('UTC', s.created_at) AS DATE) AS INTEGER) AS days_waiting,
       CASE WHEN t.disposition = 'push' THEN 'push_skipped'
            WHEN t.disposition IS NOT NULL THEN t.disposition
            WHEN s.parent_record_id IS NULL THEN 'no_parent'
            WHEN p.record_id IS NULL THEN 'unknown_person'
            ELSE 'not_triaged' END AS reason
FROM still s LEFT JOIN triage t ON t.entry_id = s.entry_id
LEFT JOIN people p ON p.record_id = s.parent_record_id"""


# Stale contacts' channel ids with people's mirrored ids as the channel's contact index (as the job does).
RESOLVE_CHANNEL_CONTACTS_SQL = f"""
WITH stale AS ({STALE_CONTACTS_SQL}),
idx AS (SELECT nullif(lower({strip_sql("email")}), '') AS e, min(channel_contact_id) AS by_email
        FROM people WHERE channel_contact_id IS NOT NULL GROUP BY 1),
j AS (SELECT s.*, idx.by_email FROM stale s
      LEFT JOIN idx ON idx.e = nullif(lower({strip_sql("s.email")}), ''))
SELECT record_id, email,
       CASE WHEN NOT {blank_sql("channel_contact_id")} THEN channel_contact_id ELSE by_email END AS channel_contact_id,
       CASE WHEN NOT {blank_sql("channel_contact_id")} THEN 'mirrored'
            WHEN by_email IS NOT NULL THEN 'email' ELSE 'unresolved' END AS resolved_by
FROM j"""
