"""Rep batch jobs over a folder of tables: each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnflow.functions.text import is_blank
from cairnflow.operators import outreach as o
from cairnflow.operators import tasks as task_ops
from cairnflow.operators.drafts import resolve_task_drafts as resolve
from cairnflow.operators.reply_model import reply_likelihood as likelihood
from cairnflow.plans.outreach_run import outreach_run as run_plan
from cairnflow.schemas import BATCH_CHECKPOINT
from cairnflow.settings import AS_OF_DATE, LIKELIHOOD_AS_OF, reps_frame
from cairnflow.sources.tables import Tables


def _enriched(spark: SparkSession, t: Tables) -> DataFrame:
    reps = reps_frame(spark)
    cands = o.rep_candidates(t.people, reps)
    return o.enrich_candidates(cands, t.people, t.companies, o.candidate_bound(reps))


def rep_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return o.rep_candidates(Tables(spark, tables_dir).people, reps_frame(spark))


def owner_pool_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Never-contacted pool per contact owner, narrowed to what a rep batch can use."""
    return o.owner_pool_sizes(Tables(spark, tables_dir).people, reps_frame(spark))


def enrich_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _enriched(spark, Tables(spark, tables_dir))


def segment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return o.segment_mix(_enriched(spark, Tables(spark, tables_dir)))


def _batch(spark: SparkSession, t: Tables) -> DataFrame:
    return o.segment_batch(_enriched(spark, t))


def segment_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _batch(spark, Tables(spark, tables_dir)).select("rep", "record_id", "batch_pos", "vertical", "size")


def expand_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return o.expand_cadence(_batch(spark, Tables(spark, tables_dir)))


def draft_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return o.draft_requests(_batch(spark, Tables(spark, tables_dir)))


def email_draft_generation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three drafts per batched contact from the drafting requests, parsed into rows."""
    requests = o.draft_requests(_batch(spark, Tables(spark, tables_dir)))
    return o.parse_draft_responses(o.template_writer(requests))


def outreach_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduled outreach tasks of a live run, with the drafts attached to each task."""
    t = Tables(spark, tables_dir)
    run = run_plan(t.people, t.companies, reps_frame(spark))
    drafts = run.drafts.select("task_id", "subject", "body")
    return run.tasks.join(drafts, "task_id", "left")


def upsert_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Today's batch upserted into a batch checkpoint of earlier pushes.

    The earlier checkpoint is derived from the rotation log's pushes (one row
    per person, dated by their latest push); today's batch replaces any
    matching person with a newer row.
    """
    t = Tables(spark, tables_dir)
    earlier = (t.rotation_log.where(F.col("action") == "push")
               .groupBy("record_id").agg(F.max("run_date").alias("batch_date"))
               .select(F.col("record_id").alias("contact_record_id"), F.lit(None).cast("string").alias("name"),
                       F.lit(None).cast("string").alias("company"), "batch_date",
                       F.lit(None).cast("string").alias("rep")))
    today = _batch(spark, t).select(F.col("record_id").alias("contact_record_id"), "name",
                                    F.col("company_name").alias("company"),
                                    F.lit(AS_OF_DATE).alias("batch_date"), "rep")
    current = earlier.select(*[F.col(f.name).cast(f.dataType) for f in BATCH_CHECKPOINT.fields])
    return o.upsert_by_key(current, today, ["contact_record_id"], "batch_date")


def resolve_task_drafts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages for today's outreach tasks and the reps' queued tasks.

    Outreach tasks use the drafts stored for them. Queued tasks have none: for
    emails and follow-ups the rep writes subject and body, which are derived from
    the task's text here. Calls and tasks without text are asked for without either.
    """
    t = Tables(spark, tables_dir)
    reps = reps_frame(spark)
    run = run_plan(t.people, t.companies, reps)
    none = F.lit(None).cast("string")
    queue = task_ops.task_queue(task_ops.shape_tasks(t.tasks, reps))
    written = (F.col("task_type") != "call") & ~is_blank(F.col("text"))
    requests = run.tasks.select("task_id", "rep", none.alias("subject"), none.alias("body")).unionByName(
        queue.select("task_id", "rep", F.when(written, F.col("text")).alias("subject"),
                     F.when(written, F.concat(F.lit("Hello,\n\nI am writing about: "), "text")).alias("body")))
    link = F.struct(F.lit("people").alias("object"), "record_id")
    tasks = t.tasks.select("task_id", "linked_records").unionByName(
        run.tasks.select("task_id", F.array(link).cast(t.tasks.schema["linked_records"].dataType).alias("linked_records")))
    return resolve(requests, run.drafts, tasks, t.people)


def reply_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each person is to answer a first email, judged two months before the other jobs' date."""
    t = Tables(spark, tables_dir)
    return likelihood(t.people, t.companies, t.emails, LIKELIHOOD_AS_OF)
