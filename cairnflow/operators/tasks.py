"""Rep task queues: shaping open tasks, counting, cutting the queue and adding context.

Reps are few and one rep holds most tasks, so per-rep work uses literal
limits (the per-task ``WindowGroupLimit`` keeps at most ``limit`` rows per rep
before the shuffle) or partial aggregation, never a full per-rep sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairnflow.functions.joins import broadcast_bounded, materialize_bounded, restrict_to
from cairnflow.functions.ranking import top_rows
from cairnflow.functions.text import strip, strip_sql
from cairnflow.settings import AS_OF_DATE

BUCKETS = ("overdue", "today", "upcoming", "none")
TYPES = ("call", "email", "followup")
PERSON_OBJECTS = ("people", "people-object-id")
NOTE_PREVIEW_CHARS = 400
NOTES_PER_CARD = 3
BROADCAST_OPTION_ROWS = 100_000


def _deadline_day(c):
    head = F.substring(c, 1, 10)
    parsed = F.to_date(F.try_to_timestamp(head, F.lit("yyyy-MM-dd")))
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}"), parsed)


def task_text() -> Column:
    """A task's title: the plain text, or the formatted one where that is missing; '' without either."""
    return F.coalesce(F.when(F.col("content_plaintext") != "", F.col("content_plaintext")),
                      F.when(F.col("content") != "", F.col("content")), F.lit(""))


def type_of(text: Column) -> Column:
    """'call', 'email' or 'followup', by how the title begins."""
    low = F.lower(strip(text))
    return F.when(low.startswith("call"), "call").when(low.startswith("email"), "email").otherwise("followup")


def linked_person() -> Column:
    """The record id of a task's first link to a person."""
    return F.get(F.filter("linked_records", lambda l: l["object"].isin(*PERSON_OBJECTS)), 0)["record_id"]


def shape_tasks(tasks: DataFrame, reps: DataFrame, as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """One row per open task and assigned rep with type, due bucket, company and linked person."""
    open_tasks = tasks.where(~F.coalesce(F.col("is_completed"), F.lit(False)))
    t = open_tasks.select("task_id", task_text().alias("text"), "deadline_at", "created_at",
                          F.explode(F.array_distinct("assignees")).alias("member_id"),
                          "linked_records")
    # reps is a parameter table of a handful of rows
    t = t.join(F.broadcast(reps.select("rep", "member_id")), "member_id", "inner")
    after = F.get(F.split(F.col("text"), "·", 2), 1)
    company = strip(F.get(F.split(after, ":", 2), 0))
    return t.select("rep", "task_id", "text", type_of(F.col("text")).alias("task_type"),
                    F.when(company != "", company).alias("company"),
                    linked_person().alias("person_id"), due_bucket(as_of).alias("due_bucket"),
                    "deadline_at", "created_at")


def due_bucket(as_of: dt.date) -> Column:
    """'overdue', 'today', 'upcoming', or 'none' for tasks without a readable deadline."""
    day, today = _deadline_day(F.col("deadline_at")), F.lit(as_of)
    return (F.when(day.isNull(), "none").when(day < today, "overdue").when(day == today, "today").otherwise("upcoming"))


def rep_cadence_progress(tasks: DataFrame, reps: DataFrame, steps: list[str], as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """Per rep and cadence step: open tasks by due bucket, and completed ones; zeros where there are none.

    A task belongs to the step whose label its title starts with, in any case.
    """
    done, low = F.coalesce("is_completed", F.lit(False)), F.lower(strip(task_text()))
    step = F.coalesce(*[F.when(low.startswith(s.lower()), F.lit(s)) for s in steps])
    # reps is a parameter table of a handful of rows
    found = (tasks.select(step.alias("step"), done.alias("_done"), due_bucket(as_of).alias("_bucket"), F.explode(F.array_distinct("assignees")).alias("member_id"))
             .where(F.col("step").isNotNull()).join(F.broadcast(reps.select("rep", "member_id")), "member_id").groupBy("rep", "step")
             .agg(*[F.count_if(~F.col("_done") & (F.col("_bucket") == b)).alias("no_deadline" if b == "none" else b) for b in BUCKETS],
                  F.count_if(~F.col("_done")).alias("open_tasks"), F.count_if("_done").alias("completed")))
    every = reps.select("rep", F.explode(F.array(*map(F.lit, steps))).alias("step"))
    return every.join(found, ["rep", "step"], "left").na.fill(0)


def _filtered(rep_tasks: DataFrame, bucket: str, task_type: str) -> DataFrame:
    if bucket != "all":
        rep_tasks = rep_tasks.where(F.col("due_bucket") == bucket)
    if task_type != "all":
        rep_tasks = rep_tasks.where(F.col("task_type") == task_type)
    return rep_tasks


def task_queue(rep_tasks: DataFrame, bucket: str = "all", task_type: str = "all",
               limit: int = 50) -> DataFrame:
    """Each rep's queue: filtered, sorted by deadline text (NULL as '9999'), title, creation, id."""
    order = [F.coalesce(F.col("deadline_at"), F.lit("9999")).asc(), F.col("text").asc(),
             F.col("created_at").asc_nulls_last(), F.col("task_id").asc()]
    q = top_rows(_filtered(rep_tasks, bucket, task_type), ["rep"], order, "queue_rank", max(1, limit))
    return q.select("rep", "task_id", "text", "task_type", "company", "person_id", "due_bucket",
                    "deadline_at", "queue_rank")


def task_queue_counts(rep_tasks: DataFrame, reps: DataFrame, bucket: str = "all",
                      task_type: str = "all", limit: int = 50) -> DataFrame:
    """Per rep: open counts by bucket and type (before filters) and matched/returned/truncated."""
    limit = max(1, limit)
    match = F.lit(True)
    if bucket != "all":
        match = match & (F.col("due_bucket") == bucket)
    if task_type != "all":
        match = match & (F.col("task_type") == task_type)
    c = rep_tasks.groupBy("rep").agg(
        F.count(F.lit(1)).alias("total_open"),
        F.count_if(F.col("due_bucket") == "overdue").alias("overdue"),
        F.count_if(F.col("due_bucket") == "today").alias("today"),
        F.count_if(F.col("due_bucket") == "upcoming").alias("upcoming"),
        F.count_if(F.col("due_bucket") == "none").alias("no_deadline"),
        F.count_if(F.col("task_type") == "call").alias("calls"),
        F.count_if(F.col("task_type") == "email").alias("emails"),
        F.count_if(F.col("task_type") == "followup").alias("followups"),
        F.count_if(match).alias("matched"))
    counts = ["total_open", "overdue", "today", "upcoming", "no_deadline", "calls", "emails",
              "followups", "matched"]
    j = F.broadcast(reps.select("rep")).join(c, "rep", "left")
    out = j.select("rep", *[F.coalesce(F.col(x), F.lit(0)).cast("bigint").alias(x) for x in counts])
    return out.select("*", F.least(F.col("matched"), F.lit(limit)).cast("bigint").alias("returned"),
                      (F.col("matched") > limit).alias("truncated"))


def note_previews(notes: DataFrame, people_ids: DataFrame, per_person: int = NOTES_PER_CARD,
                  max_people: int | None = None) -> DataFrame:
    """record_id -> newest ``per_person`` note previews, newest first (only for the given people).

    ``max_people`` is a proven bound on ``people_ids``; a small one is broadcast
    so the notes table is filtered where it is read.
    """
    n = restrict_to(notes, "record_id", people_ids, "record_id", max_people)
    n = top_rows(n, ["record_id"], [F.col("created_at").desc_nulls_last(), F.col("note_id").desc()],
                 "_nrank", per_person)
    body = strip(F.coalesce(F.col("content"), F.lit("")))
    preview = F.when(F.length(body) > NOTE_PREVIEW_CHARS,
                     F.concat(F.substring(body, 1, NOTE_PREVIEW_CHARS), F.lit("..."))).otherwise(body)
    n = n.select("record_id", F.struct(F.col("_nrank"), preview.alias("p")).alias("_n"))
    return (n.groupBy("record_id")
            .agg(F.transform(F.sort_array(F.collect_list("_n")), lambda s: s["p"]).alias("notes")))


def queue_bound(reps: DataFrame, limit: int = 50) -> int:
    """A proven bound on queue rows: at most ``max(1, limit)`` per rep."""
    return reps.count() * max(1, limit)


def task_context(queue: DataFrame, people: DataFrame, companies: DataFrame,
                 notes: DataFrame, max_queue_rows: int | None = None) -> DataFrame:
    """Adds the linked person's details, company and note previews to each queued task.

    ``max_queue_rows`` is a proven bound on the queue (see ``queue_bound``).
    When it is small, the queue's people, their companies and notes are
    picked out with broadcast key lists, so people, companies and notes are
    read and filtered in place rather than shuffled.
    """
    bound = max_queue_rows
    # the queue and its people are read by several lookups: each is computed once
    queue = materialize_bounded(queue, bound)
    wanted = queue.where(F.col("person_id").isNotNull()).select(F.col("person_id").alias("record_id")).distinct()
    p = (restrict_to(people, "record_id", wanted, "record_id", bound)
         .select(F.col("record_id").alias("_pid"), "full_name", "email",
                 F.coalesce(F.when(F.col("cell_phone") != "", F.col("cell_phone")), F.col("phone")).alias("phone"),
                 "prospect_path", "company_id"))
    p = materialize_bounded(p, bound)
    co = companies.select(F.col("company_id").alias("_cid"), F.col("name").alias("company_name"))
    co = broadcast_bounded(restrict_to(co, "_cid", p, "company_id", bound), bound)
    p = p.join(co, p["company_id"] == co["_cid"], "left")
    previews = note_previews(notes, wanted, max_people=bound).withColumnRenamed("record_id", "_nid")
    j = (queue.join(broadcast_bounded(p, bound), queue["person_id"] == p["_pid"], "left")
         .join(broadcast_bounded(previews, bound), F.col("person_id") == F.col("_nid"), "left"))
    linked = F.col("person_id").isNotNull()
    found = F.col("_pid").isNotNull()

    def detail(c):
        return F.when(found, c)

    return j.select(
        "rep", "task_id", "queue_rank",
        linked.alias("available"),
        F.when(linked & ~found, F.lit("person_not_found")).alias("error"),
        detail(F.col("full_name")).alias("full_name"), detail(F.col("email")).alias("email"),
        detail(F.col("phone")).alias("phone"), detail(F.col("prospect_path")).alias("prospect_path"),
        detail(F.col("company_name")).alias("company_name"),
        detail(F.coalesce(F.col("notes"), F.array().cast("array<string>"))).alias("notes"))


def outcome_options(people: DataFrame, registry: DataFrame) -> DataFrame:
    """Per person, the active call outcomes for their audience, numbered by name."""
    params = F.from_json(F.col("action_params"), "map<string,string>")
    audience = (F.when(params.isNull(), F.lit("prospecting"))
                .when(~F.map_contains_key(params, "audience"), F.lit("prospecting"))
                .otherwise(F.element_at(params, F.lit("audience"))))
    reg = (registry.where(F.coalesce(F.col("active"), F.lit(False)))
           .select("tag_name", audience.alias("audience")))
    reg = reg.select("tag_name", F.explode(
        F.when(F.col("audience") == "both", F.array(F.lit("maintenance"), F.lit("prospecting")))
        .otherwise(F.array(F.col("audience")))).alias("audience")).where(F.col("audience").isNotNull())
    reg = reg.withColumn("option_rank", F.row_number().over(
        Window.partitionBy("audience").orderBy(F.col("tag_name").asc())).cast("bigint"))
    wanted = F.when(F.col("prospect_path") == "Client", F.lit("maintenance")).otherwise(F.lit("prospecting"))
    p = people.select("record_id", wanted.alias("audience"))
    # The join key has two values, so a shuffle join would send half of all people to one
    # task. The options table is broadcast when its size is checked to be small.
    if reg.count() <= BROADCAST_OPTION_ROWS:
        reg = F.broadcast(reg)
    return p.join(reg, "audience", "inner").select("record_id", "tag_name", "option_rank")


def complete_tasks(tasks: DataFrame, completions: DataFrame) -> DataFrame:
    """Task completion state after applying completion requests (task_id rows)."""
    done = completions.select(F.col("task_id").alias("_done")).where(F.col("_done").isNotNull()).distinct()
    j = tasks.join(done, tasks["task_id"] == done["_done"], "left")
    hit = F.col("_done").isNotNull()
    return j.select("task_id",
                    F.when(hit, F.lit(True)).otherwise(F.col("is_completed")).alias("is_completed"),
                    (hit & ~F.coalesce(F.col("is_completed"), F.lit(False))).alias("completed_now"))


def completed_tasks_snapshot(tasks: DataFrame, completions: DataFrame) -> DataFrame:
    """The full tasks table with is_completed updated, for writing as a new snapshot."""
    state = complete_tasks(tasks, completions).select(F.col("task_id").alias("_t"), F.col("is_completed").alias("_c"))
    j = tasks.join(state, tasks["task_id"] == state["_t"], "left")
    return j.select(*[F.col("_c").alias(c) if c == "is_completed" else F.col(c) for c in tasks.columns])


# Reference SQL (DuckDB) for the default reps and as_of 2026-01-01.
_REPS_SQL = """reps(rep, member_id) AS (VALUES ('pike', 'm-4f1a90c2'), ('vale', 'm-7b22e013'),
  ('quill', 'm-c03d5e77'), ('brenner', 'm-91aa6b40'), ('okafor', 'm-0e5f2d19'))"""

SHAPE_TASKS_SQL = f"""
WITH {_REPS_SQL},
t AS (
  SELECT task_id, coalesce(nullif(content_plaintext, ''), nullif(content, ''), '') AS text,
         deadline_at, created_at, linked_records, unnest(list_distinct(assignees)) AS member_id
  FROM tasks WHERE NOT coalesce(is_completed, false)),
d AS (
  SELECT *, CASE WHEN regexp_matches(deadline_at, '^\\d{{4}}-\\d{{2}}-\\d{{2}}')
                 THEN CAST(try_strptime(substr(deadline_at, 1, 10), '%Y-%m-%d') AS DATE) END AS day
  FROM t)
SELECT r.rep, d.task_id, d.text,
       CASE WHEN lower(trim(d.text)) LIKE 'call%' THEN 'call'
            WHEN lower(trim(d.text)) LIKE 'email%' THEN 'email' ELSE 'followup' END AS task_type,
       CASE WHEN position('·' IN d.text) > 0
            THEN nullif(trim(split_part(substr(d.text, position('·' IN d.text) + 1), ':', 1)), '') END AS company,
       list_filter(d.linked_records, lambda x: x.object IN ('people', 'people-object-id'))[1].record_id AS person_id,
       CASE WHEN d.day IS NULL THEN 'none' WHEN d.day < DATE '2026-01-01' THEN 'overdue'
            WHEN d.day = DATE '2026-01-01' THEN 'today' ELSE 'upcoming' END AS due_bucket,
       d.deadline_at, d.created_at
FROM d JOIN reps r USING (member_id)
"""

REP_CADENCE_PROGRESS_SQL = f"""
WITH {_REPS_SQL}, steps(step) AS (VALUES ('Email 1/3'), ('Email 2/3'), ('Call 1/1'), ('Left a VM')),
t AS (SELECT lower(trim(coalesce(nullif(content_plaintext, ''), nullif(content, ''), ''))) AS text, coalesce(is_completed, false) AS done,
             CASE WHEN regexp_matches(deadline_at, '^\\d{{4}}-\\d{{2}}-\\d{{2}}')
                  THEN CAST(try_strptime(substr(deadline_at, 1, 10), '%Y-%m-%d') AS DATE) END AS day,
             unnest(list_distinct(assignees)) AS member_id FROM tasks)
SELECT r.rep, s.step, count(*) FILTER (WHERE NOT done AND day < DATE '2026-01-01') AS overdue,
       count(*) FILTER (WHERE NOT done AND day = DATE '2026-01-01') AS today, count(*) FILTER (WHERE NOT done AND day > DATE '2026-01-01') AS upcoming,
       count(*) FILTER (WHERE NOT done AND day IS NULL) AS no_deadline, count(*) FILTER (WHERE NOT done) AS open_tasks,
       count(*) FILTER (WHERE done) AS completed
FROM reps r CROSS JOIN steps s LEFT JOIN t ON t.member_id = r.member_id AND starts_with(t.text, lower(s.step)) GROUP BY r.rep, s.step
"""

TASK_QUEUE_SQL = f"""
SELECT rep, task_id, text, task_type, company, person_id, due_bucket, deadline_at, queue_rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY rep ORDER BY coalesce(deadline_at, '9999'), text,
                                    created_at, task_id) AS BIGINT) AS queue_rank
  FROM ({SHAPE_TASKS_SQL})) WHERE queue_rank <= 50
"""

TASK_QUEUE_COUNTS_SQL = f"""
WITH {_REPS_SQL}, s AS ({SHAPE_TASKS_SQL}),
c AS (SELECT rep, count(*) AS total_open,
             count(*) FILTER (WHERE due_bucket = 'overdue') AS overdue,
             count(*) FILTER (WHERE due_bucket = 'today') AS today,
             count(*) FILTER (WHERE due_bucket = 'upcoming') AS upcoming,
             count(*) FILTER (WHERE due_bucket = 'none') AS no_deadline,
             count(*) FILTER (WHERE task_type = 'call') AS calls,
             count(*) FILTER (WHERE task_type = 'email') AS emails,
             count(*) FILTER (WHERE task_type = 'followup') AS followups
      FROM s GROUP BY rep)
SELECT r.rep, CAST(coalesce(total_open, 0) AS BIGINT) AS total_open,
       CAST(coalesce(overdue, 0) AS BIGINT) AS overdue, CAST(coalesce(today, 0) AS BIGINT) AS today,
       CAST(coalesce(upcoming, 0) AS BIGINT) AS upcoming, CAST(coalesce(no_deadline, 0) AS BIGINT) AS no_deadline,
       CAST(coalesce(calls, 0) AS BIGINT) AS calls, CAST(coalesce(emails, 0) AS BIGINT) AS emails,
       CAST(coalesce(followups, 0) AS BIGINT) AS followups,
       CAST(coalesce(total_open, 0) AS BIGINT) AS matched,
       CAST(least(coalesce(total_open, 0), 50) AS BIGINT) AS returned,
       coalesce(total_open, 0) > 50 AS truncated
FROM reps r LEFT JOIN c USING (rep)
"""

OUTCOME_OPTIONS_SQL = """
WITH reg AS (
  SELECT tag_name,
         CASE WHEN action_params IS NULL OR NOT json_valid(action_params) THEN 'prospecting'
              WHEN json_type(action_params, '$.audience') IS NULL THEN 'prospecting'
              ELSE json_extract_string(action_params, '$.audience') END AS audience
  FROM outcome_registry WHERE coalesce(active, false)),
ex AS (
  SELECT tag_name, unnest(CASE WHEN audience = 'both' THEN ['maintenance', 'prospecting'] ELSE [audience] END) AS audience
  FROM reg),
ranked AS (
  SELECT tag_name, audience,
         CAST(row_number() OVER (PARTITION BY audience ORDER BY tag_name COLLATE "binary") AS BIGINT) AS option_rank
  FROM ex WHERE audience IS NOT NULL)
SELECT p.record_id, r.tag_name, r.option_rank
FROM people p JOIN ranked r
  ON r.audience = CASE WHEN p.prospect_path = 'Client' THEN 'maintenance' ELSE 'prospecting' END
"""

_CONTEXT_CTE = f"""
q AS ({TASK_QUEUE_SQL}),
n AS (
  SELECT record_id, created_at, note_id, {strip_sql("coalesce(content, '')")} AS body FROM contact_notes),
nt AS (
  SELECT record_id, list(preview ORDER BY rn) AS notes FROM (
    SELECT record_id,
           CASE WHEN length(body) > {NOTE_PREVIEW_CHARS} THEN substr(body, 1, {NOTE_PREVIEW_CHARS}) || '...'
                ELSE body END AS preview,
           row_number() OVER (PARTITION BY record_id ORDER BY created_at DESC NULLS LAST, note_id DESC) AS rn
    FROM n)
  WHERE rn <= {NOTES_PER_CARD} GROUP BY record_id),
cards AS (
  SELECT q.rep, q.task_id, q.queue_rank, q.person_id IS NOT NULL AS available,
         CASE WHEN q.person_id IS NOT NULL AND p.record_id IS NULL THEN 'person_not_found' END AS error,
         p.full_name, p.email, coalesce(nullif(p.cell_phone, ''), p.phone) AS phone, p.prospect_path,
         co.name AS company_name,
         CASE WHEN p.record_id IS NOT NULL THEN coalesce(nt.notes, CAST([] AS VARCHAR[])) END AS notes
  FROM q LEFT JOIN people p ON p.record_id = q.person_id
  LEFT JOIN companies co ON co.company_id = p.company_id
  LEFT JOIN nt ON nt.record_id = p.record_id)
"""

TASK_CONTEXT_SQL = f"""WITH {_CONTEXT_CTE}
SELECT rep, task_id, available, error, full_name, email, phone, prospect_path, company_name, notes FROM cards"""

REP_TASK_BOARD_SQL = f"""WITH {_CONTEXT_CTE}
SELECT rep, task_id, queue_rank, available, error, full_name, email, phone, prospect_path, company_name, notes
FROM cards"""
