"""Rep batches: candidates, enrichment, segment mix, the same-segment batch and its task cadence.

Per-rep limits are literal (window 400, batch 25), so Spark keeps at most that
many rows per rep in each task before the shuffle; one rep owning most people
never forces a full per-rep sort.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairnflow.functions.joins import broadcast_bounded, materialize_bounded, restrict_to
from cairnflow.functions.ranking import top_rows
from cairnflow.functions.text import blank_sql, is_blank, strip
from cairnflow.settings import AS_OF_DATE, DEFAULT_REPS

CANDIDATE_WINDOW = 400
BATCH_SIZE = 25


@dataclass(frozen=True)
class Step:
    step: int
    label: str
    day: int
    draft_key: str | None


# The outreach cadence: four tasks per contact, due at 17:00 UTC on the given day offset.
CADENCE: tuple[Step, ...] = (
    Step(1, "Email 1/3", 0, "email_1"),
    Step(2, "Email 2/3", 3, "email_2"),
    Step(3, "Call 1/1", 4, None),
    Step(4, "Left a VM", 4, "left_vm"),
)
DUE_HOUR = 17
DRAFT_KEYS = ("email_1", "email_2", "left_vm")


def _oldest_first() -> list[Column]:
    return [F.col("created_at").asc_nulls_last(), F.col("record_id").asc()]


def rep_candidates(people: DataFrame, reps: DataFrame, checkpoint: DataFrame | None = None,
                   window: int = CANDIDATE_WINDOW) -> DataFrame:
    """Per rep, the oldest never-contacted, unsuppressed, never-batched people it owns."""
    owners = reps.select("rep", F.explode("owner_names").alias("contact_owner"))
    eligible = people.where((F.col("prospect_path") == "Never Contacted") &
                            ~F.coalesce(F.col("suppression") == "Unsubscribed", F.lit(False)))
    if checkpoint is not None:
        done = checkpoint.select(F.col("contact_record_id").alias("record_id"))
        eligible = eligible.join(done, "record_id", "left_anti")
    # owners is a parameter table with a handful of rows
    c = eligible.select("record_id", "created_at", "contact_owner").join(F.broadcast(owners), "contact_owner")
    return top_rows(c, ["rep"], _oldest_first(), "pos", window).select("rep", "record_id", "pos")


def candidate_bound(reps: DataFrame, window: int = CANDIDATE_WINDOW) -> int:
    """A proven bound on candidate rows: at most ``window`` per rep."""
    return reps.count() * window


def enrich_candidates(candidates: DataFrame, people: DataFrame, companies: DataFrame,
                      max_candidates: int | None = None) -> DataFrame:
    """Adds display and segment fields; drops people without an email or a company reference.

    ``max_candidates`` is a proven bound on the candidate rows (see
    ``candidate_bound``). When it is small the candidates are broadcast and
    companies are first narrowed to the candidates' companies, so neither
    people nor companies is shuffled.
    """
    cands = broadcast_bounded(candidates, max_candidates)
    p = people.select(F.col("record_id").alias("_pid"), "full_name", "job_title", "email", "company_id")
    j = cands.join(p, cands["record_id"] == p["_pid"], "inner")
    j = j.where(~is_blank(F.col("email")) & ~is_blank(F.col("company_id")))
    # read once: the company key list and the rows below both use it
    j = materialize_bounded(j, max_candidates)
    co = companies.select(F.col("company_id").alias("_cid"), F.col("name").alias("_cname"),
                          "vertical", F.col("employee_range").alias("size"))
    co = broadcast_bounded(restrict_to(co, "_cid", j, "company_id", max_candidates), max_candidates)
    j = j.join(co, j["company_id"] == co["_cid"], "left")
    found = F.col("_cid").isNotNull()
    return j.select(
        "rep", "record_id", "pos",
        F.when(is_blank(F.col("full_name")), F.lit("(unknown)")).otherwise(F.col("full_name")).alias("name"),
        F.coalesce(F.col("job_title"), F.lit("")).alias("title"),
        "email",
        F.when(found, F.col("_cname")).otherwise(F.lit("(unknown company)")).alias("company_name"),
        F.when(found, F.col("vertical")).alias("vertical"),
        F.when(found, F.col("size")).alias("size"))


def owner_pool_sizes(people: DataFrame, reps: DataFrame) -> DataFrame:
    """Per contact owner: the never-contacted pool and how much of it a rep batch can use.

    never_contacted: prospect_path 'Never Contacted'; eligible: of those, not
    unsubscribed (the candidate rule); with_email: eligible with an address;
    with_company: and with a company reference (what enrichment keeps). rep is
    the rep owning that name, NULL for owners no rep covers. One aggregate per
    owner, combined map-side, so an owner holding most people is no hot spot.
    """
    nc = F.col("prospect_path") == "Never Contacted"
    eligible = nc & ~F.coalesce(F.col("suppression") == "Unsubscribed", F.lit(False))
    mailable = eligible & ~is_blank(F.col("email"))
    placed = mailable & ~is_blank(F.col("company_id"))
    sizes = (people.groupBy("contact_owner")
             .agg(F.count_if(nc).alias("never_contacted"), F.count_if(eligible).alias("eligible"),
                  F.count_if(mailable).alias("with_email"), F.count_if(placed).alias("with_company")))
    # owners is a parameter table with a handful of rows
    owners = reps.select("rep", F.explode("owner_names").alias("_owner"))
    j = sizes.join(F.broadcast(owners), sizes["contact_owner"] == owners["_owner"], "left")
    return j.select("contact_owner", "rep", *[F.col(c).cast("bigint").alias(c) for c in
                                              ("never_contacted", "eligible", "with_email", "with_company")])

def segment_mix(enriched: DataFrame) -> DataFrame:
    """Per rep and (vertical, size): size, first position and rank (largest first).

    A rep has at most ``CANDIDATE_WINDOW`` candidates, so the per-rep window is bounded.
    """
    seg = (enriched.groupBy("rep", "vertical", "size")
           .agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.min("pos").cast("bigint").alias("first_pos")))
    w = Window.partitionBy("rep").orderBy(F.col("n").desc(), F.col("first_pos").asc())
    return seg.withColumn("segment_rank", F.row_number().over(w).cast("bigint"))


def segment_batch(enriched: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Each rep's batch: the largest segments first, each in candidate order."""
    w = Window.partitionBy("rep", "vertical", "size")
    e = (enriched.withColumn("_n", F.count(F.lit(1)).over(w))
         .withColumn("_first", F.min("pos").over(w)))
    order = [F.col("_n").desc(), F.col("_first").asc(), F.col("pos").asc()]
    b = top_rows(e, ["rep"], order, "batch_pos", batch_size)
    return b.drop("_n", "_first")


def task_id_for(record_id: Column, due: Column, step: Column) -> Column:
    """Deterministic task id from person, due day and step: stable across reruns."""
    return F.sha2(F.concat_ws("|", record_id, F.date_format(due, "yyyy-MM-dd"), step.cast("string")), 256)


def expand_cadence(batch: DataFrame, as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """Four outreach tasks per batched contact with titles, due times and draft keys."""
    base = dt.datetime(as_of.year, as_of.month, as_of.day, DUE_HOUR, tzinfo=dt.timezone.utc)
    steps = F.array(*[
        F.struct(F.lit(s.step).alias("step"), F.lit(s.label).alias("label"),
                 F.lit(base + dt.timedelta(days=s.day)).cast("timestamp").alias("due_at"),
                 F.lit(s.draft_key).cast("string").alias("draft_key"))
        for s in CADENCE])
    x = batch.select("rep", "record_id", "name", "company_name", F.inline(steps))
    return x.select(
        task_id_for(F.col("record_id"), F.col("due_at"), F.col("step")).alias("task_id"),
        "rep", "record_id", F.col("step").cast("int").alias("step"),
        F.format_string("%s · %s: %s", F.col("label"), F.coalesce("company_name", F.lit("")), F.col("name")).alias("title"),
        "due_at", "draft_key")


def draft_requests(batch: DataFrame) -> DataFrame:
    """One drafting request per batched contact, with segment defaults filled in."""
    return batch.select("rep", "record_id", "name", "title", "company_name",
                        F.coalesce(F.col("vertical"), F.lit("nonprofit")).alias("vertical"),
                        F.coalesce(F.col("size"), F.lit("unknown")).alias("size"))


def render_prompts(requests: DataFrame, template: str) -> DataFrame:
    """The caller's prompt template filled per request (``{name}``-style fields)."""
    text = F.lit(template)
    for field in ("rep", "name", "title", "company_name", "vertical", "size"):
        text = F.replace(text, F.lit("{" + field + "}"), F.coalesce(F.col(field), F.lit("")))
    return requests.select("rep", "record_id", text.alias("prompt"))


_DRAFT = "struct<subject:string, body:string>"
_DRAFTS = f"struct<email_1:{_DRAFT}, email_2:{_DRAFT}, left_vm:{_DRAFT}>"


def parse_draft_responses(responses: DataFrame) -> DataFrame:
    """Drafting responses -> one row per (record_id, draft_key) with subject and body, or a rejection.

    ``responses`` has record_id and content array<struct<type,text>>. Text
    blocks are joined, code fences stripped and the JSON parsed; a contact
    whose JSON is bad or lacks a draft key is rejected as a whole (status
    'rejected' with a reason) and keeps no draft rows.
    """
    text = F.array_join(F.transform(F.filter("content", lambda b: b["type"] == "text"), lambda b: b["text"]), "")
    cleaned = strip(F.regexp_replace(strip(text), r"^```[A-Za-z]*\s*|\s*```$", ""))
    r = responses.select("record_id", cleaned.alias("_text"))
    r = r.withColumn("_valid", F.coalesce(
        F.schema_of_variant(F.try_parse_json(F.col("_text"))).startswith("OBJECT"), F.lit(False)))
    r = r.withColumn("_d", F.when(F.col("_valid"), F.from_json(F.col("_text"), _DRAFTS)))
    complete = F.lit(True)
    for k in DRAFT_KEYS:
        complete = complete & F.col(f"_d.{k}.subject").isNotNull() & F.col(f"_d.{k}.body").isNotNull()
    r = r.withColumn("_complete", F.coalesce(complete, F.lit(False)))
    reason = (F.when(~F.col("_valid"), F.lit("bad_json"))
              .when(~F.col("_complete"), F.lit("missing_key")))
    none = F.lit(None).cast("string")
    drafts = F.array(*[F.struct(F.lit("ok").alias("status"), none.alias("reason"), F.lit(k).alias("draft_key"),
                                F.col(f"_d.{k}.subject").alias("subject"), F.col(f"_d.{k}.body").alias("body"))
                       for k in DRAFT_KEYS])
    rejected = F.array(F.struct(F.lit("rejected").alias("status"), reason.alias("reason"), none.alias("draft_key"),
                                none.alias("subject"), none.alias("body")))
    # One pass: each contact yields its three drafts or a single rejection.
    return r.select("record_id", F.inline(F.when(F.col("_complete"), drafts).otherwise(rejected)))


def template_writer(requests: DataFrame) -> DataFrame:
    """A deterministic drafting writer built from the request fields.

    It stands in for a language model behind the same response shape, so the
    parsing and scheduling path can run without a remote service.
    """
    def draft(subject: str, body: str) -> Column:
        def fill(s: str) -> Column:
            out = F.lit(s)
            for field in ("name", "title", "company_name", "vertical", "size", "rep"):
                out = F.replace(out, F.lit("{" + field + "}"), F.coalesce(F.col(field), F.lit("")))
            return out
        return F.struct(fill(subject).alias("subject"), fill(body).alias("body"))

    payload = F.struct(
        draft("{company_name} and {vertical} outreach", "Hi {name}, as {title} at {company_name} ...").alias("email_1"),
        draft("Following up, {name}", "Hi {name}, circling back on my note to {company_name} ...").alias("email_2"),
        draft("Voicemail for {name}", "Hi {name}, this is {rep} calling about {company_name} ...").alias("left_vm"))
    return requests.select("record_id", F.array(F.struct(
        F.lit("text").alias("type"), F.to_json(payload).alias("text"))).alias("content"))


def upsert_by_key(current: DataFrame, updates: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Replace keyed rows by their newest version (by ``order``); keep all other rows.

    A stored row stays where its updates are older or undated; of equal dates the
    update wins. The newest version per key comes from a mergeable aggregate,
    so a hot key is reduced map-side. The result is a new snapshot, never
    written over the input it reads.
    """
    cols = current.columns
    changed = updates.select(*keys).distinct()
    versions = (current.join(changed, keys, "left_semi").select(*cols, F.lit(0).alias("_update"))
                .unionByName(updates.select(*cols, F.lit(1).alias("_update"))))
    newest = (versions.groupBy(*keys)
              .agg(F.max_by(F.struct(*[c for c in cols if c not in keys]),
                            F.struct(F.col(order).isNotNull(), F.col(order), "_update")).alias("_row"))
              .select(*keys, "_row.*"))
    return current.join(changed, keys, "left_anti").unionByName(newest.select(*cols))


# Reference SQL (DuckDB) for the rep batch selection with the default reps, used by the tests.
_REP_OWNERS_SQL = ", ".join(f"('{r.rep}', '{o}')" for r in DEFAULT_REPS for o in r.owner_names)

_ENRICHED_CTE = f"""
reps(rep, owner) AS (VALUES {_REP_OWNERS_SQL}),
cand AS (
  SELECT * FROM (
    SELECT r.rep, p.record_id,
           row_number() OVER (PARTITION BY r.rep ORDER BY p.created_at ASC NULLS LAST, p.record_id) AS pos
    FROM people p JOIN reps r ON p.contact_owner = r.owner
    WHERE p.prospect_path = 'Never Contacted' AND coalesce(p.suppression <> 'Unsubscribed', true))
  WHERE pos <= {CANDIDATE_WINDOW}),
enr AS (
  SELECT c.rep, c.record_id, c.pos,
         CASE WHEN {blank_sql("p.full_name")} THEN '(unknown)' ELSE p.full_name END AS name,
         coalesce(p.job_title, '') AS title, p.email,
         CASE WHEN co.company_id IS NOT NULL THEN co.name ELSE '(unknown company)' END AS company_name,
         co.vertical, co.employee_range AS size
  FROM cand c JOIN people p ON p.record_id = c.record_id
  LEFT JOIN companies co ON co.company_id = p.company_id
  WHERE NOT {blank_sql("p.email")} AND NOT {blank_sql("p.company_id")})
"""

REP_CANDIDATES_SQL = f"WITH {_ENRICHED_CTE} SELECT rep, record_id, CAST(pos AS BIGINT) AS pos FROM cand"

ENRICH_CANDIDATES_SQL = f"""WITH {_ENRICHED_CTE}
SELECT rep, record_id, CAST(pos AS BIGINT) AS pos, name, title, email, company_name, vertical, size FROM enr"""

SEGMENT_MIX_SQL = f"""WITH {_ENRICHED_CTE},
seg AS (SELECT rep, vertical, size, count(*) AS n, min(pos) AS first_pos FROM enr GROUP BY rep, vertical, size)
SELECT rep, vertical, size, CAST(n AS BIGINT) AS n, CAST(first_pos AS BIGINT) AS first_pos,
       CAST(row_number() OVER (PARTITION BY rep ORDER BY n DESC, first_pos) AS BIGINT) AS segment_rank
FROM seg"""

SEGMENT_BATCH_SQL = f"""WITH {_ENRICHED_CTE},
b AS (SELECT rep, record_id, pos, vertical, size,
             count(*) OVER (PARTITION BY rep, vertical, size) AS sn,
             min(pos) OVER (PARTITION BY rep, vertical, size) AS sf
      FROM enr)
SELECT * FROM (
  SELECT rep, record_id,
         CAST(row_number() OVER (PARTITION BY rep ORDER BY sn DESC, sf, pos) AS BIGINT) AS batch_pos,
         vertical, size
  FROM b)
WHERE batch_pos <= {BATCH_SIZE}"""

DRAFT_REQUESTS_SQL = f"""WITH {_ENRICHED_CTE},
b AS (SELECT rep, record_id, pos, vertical, size,
             count(*) OVER (PARTITION BY rep, vertical, size) AS sn,
             min(pos) OVER (PARTITION BY rep, vertical, size) AS sf
      FROM enr),
batch AS (SELECT * FROM (SELECT record_id, row_number() OVER (PARTITION BY rep ORDER BY sn DESC, sf, pos) AS bp FROM b)
          WHERE bp <= {BATCH_SIZE})
SELECT e.rep, e.record_id, e.name, e.title, e.company_name,
       coalesce(e.vertical, 'nonprofit') AS vertical, coalesce(e.size, 'unknown') AS size
FROM enr e JOIN batch USING (record_id)"""

_CADENCE_VALUES_SQL = ", ".join(
    f"({s.step}, '{s.label}', {s.day}, " + (f"'{s.draft_key}'" if s.draft_key else "CAST(NULL AS VARCHAR)") + ")"
    for s in CADENCE)

EXPAND_CADENCE_SQL = f"""WITH {_ENRICHED_CTE},
b AS (SELECT rep, record_id, pos, vertical, size,
             count(*) OVER (PARTITION BY rep, vertical, size) AS sn,
             min(pos) OVER (PARTITION BY rep, vertical, size) AS sf
      FROM enr),
batch AS (SELECT * FROM (SELECT record_id, row_number() OVER (PARTITION BY rep ORDER BY sn DESC, sf, pos) AS bp FROM b)
          WHERE bp <= {BATCH_SIZE}),
steps(step, label, day, draft_key) AS (VALUES {_CADENCE_VALUES_SQL}),
t AS (SELECT e.rep, e.record_id, e.name, e.company_name, s.step, s.label, s.draft_key,
             TIMESTAMPTZ '{AS_OF_DATE} {DUE_HOUR:02d}:00:00+00' + to_days(s.day) AS due_at
      FROM enr e JOIN batch USING (record_id), steps s)
SELECT sha256(record_id || '|' || strftime(due_at, '%Y-%m-%d') || '|' || CAST(step AS VARCHAR)) AS task_id,
       rep, record_id, CAST(step AS INTEGER) AS step, label || ' · ' || company_name || ': ' || name AS title,
       due_at, draft_key
FROM t"""

_OWNERS_ONLY_SQL = f"reps(rep, owner) AS (VALUES {_REP_OWNERS_SQL})"

OWNER_POOL_SIZES_SQL = f"""WITH {_OWNERS_ONLY_SQL},
f AS (SELECT contact_owner,
             prospect_path = 'Never Contacted' AS nc,
             prospect_path = 'Never Contacted' AND coalesce(suppression <> 'Unsubscribed', true) AS el,
             NOT {blank_sql("email")} AS em, NOT {blank_sql("company_id")} AS co
      FROM people),
s AS (SELECT contact_owner, count(*) FILTER (WHERE nc) AS never_contacted, count(*) FILTER (WHERE el) AS eligible,
             count(*) FILTER (WHERE el AND em) AS with_email, count(*) FILTER (WHERE el AND em AND co) AS with_company
      FROM f GROUP BY contact_owner)
SELECT s.contact_owner, r.rep, CAST(never_contacted AS BIGINT) AS never_contacted, CAST(eligible AS BIGINT) AS eligible,
       CAST(with_email AS BIGINT) AS with_email, CAST(with_company AS BIGINT) AS with_company
FROM s LEFT JOIN reps r ON r.owner = s.contact_owner"""

# Today's batch upserted into a checkpoint derived from the rotation log's pushes (as the job does).
UPSERT_BY_KEY_SQL = f"""WITH {_ENRICHED_CTE},
b AS (SELECT rep, record_id, pos, vertical, size,
             count(*) OVER (PARTITION BY rep, vertical, size) AS sn,
             min(pos) OVER (PARTITION BY rep, vertical, size) AS sf
      FROM enr),
batch AS (SELECT * FROM (SELECT record_id, row_number() OVER (PARTITION BY rep ORDER BY sn DESC, sf, pos) AS bp FROM b)
          WHERE bp <= {BATCH_SIZE}),
today AS (SELECT e.record_id AS contact_record_id, e.name, e.company_name AS company,
                 DATE '{AS_OF_DATE}' AS batch_date, e.rep
          FROM enr e JOIN batch USING (record_id)),
earlier AS (SELECT record_id AS contact_record_id, CAST(NULL AS VARCHAR) AS name, CAST(NULL AS VARCHAR) AS company,
                   max(run_date) AS batch_date, CAST(NULL AS VARCHAR) AS rep
            FROM rotation_log WHERE action = 'push' GROUP BY record_id)
SELECT * FROM earlier WHERE contact_record_id NOT IN (SELECT contact_record_id FROM today)
UNION ALL SELECT * FROM today"""
