"""The rep batch job: select, enrich, segment, draft, expand to tasks, move people and checkpoint.

All-or-nothing per contact: only contacts whose three drafts parsed get
tasks, a path change and a checkpoint row; the others stay eligible for the
next run. A dry run stops after selection. A live run needs
``spark.checkpoint.dir``: the writer's responses are kept there.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnflow.functions.joins import broadcast_bounded, materialize_bounded
from cairnflow.operators import outreach as o
from cairnflow.settings import AS_OF_DATE


@dataclass
class OutreachRun:
    batch: DataFrame
    tasks: DataFrame | None = None
    drafts: DataFrame | None = None
    patches: DataFrame | None = None
    checkpoint: DataFrame | None = None
    failures: DataFrame | None = None


def outreach_run(people: DataFrame, companies: DataFrame, reps: DataFrame,
                 checkpoint: DataFrame | None = None,
                 writer: Callable[[DataFrame], DataFrame] = o.template_writer,
                 as_of: dt.date = AS_OF_DATE, batch_size: int = o.BATCH_SIZE,
                 dry_run: bool = False) -> OutreachRun:
    candidates = o.rep_candidates(people, reps, checkpoint)
    enriched = o.enrich_candidates(candidates, people, companies, o.candidate_bound(reps))
    batch = o.segment_batch(enriched, batch_size)
    if dry_run:
        return OutreachRun(batch=batch)
    # The writer may call a remote model whose answers differ between calls. Its
    # answers (at most batch_size per rep) are written to the checkpoint folder
    # once, so the tasks, drafts and failures below, task retries and a lost
    # executor all see the same drafts and the writer is never asked twice.
    bound = reps.count() * batch_size
    batch = materialize_bounded(batch, bound)
    parsed = o.parse_draft_responses(writer(o.draft_requests(batch))).checkpoint(eager=True)
    good = broadcast_bounded(parsed.where(F.col("status") == "ok").select("record_id").distinct(), bound)
    failures = parsed.where(F.col("status") == "rejected").select("record_id", "reason")
    ok_batch = batch.join(good, "record_id", "left_semi")
    tasks = o.expand_cadence(ok_batch, as_of)
    drafts = (tasks.where(F.col("draft_key").isNotNull())
              .join(broadcast_bounded(parsed.where(F.col("status") == "ok").select("record_id", "draft_key", "subject", "body"),
                                      len(o.DRAFT_KEYS) * bound), ["record_id", "draft_key"])
              .select("task_id", F.col("record_id").alias("contact_record_id"),
                      F.col("draft_key").alias("sequence_position"), "subject", "body",
                      F.current_timestamp().alias("created_at")))
    patches = ok_batch.select("record_id", F.lit("In Outreach").alias("prospect_path"),
                              F.lit(as_of).alias("last_path_change_date"))
    new_checkpoint = ok_batch.select(F.col("record_id").alias("contact_record_id"), "name",
                                     F.col("company_name").alias("company"),
                                     F.lit(as_of).alias("batch_date"), "rep")
    return OutreachRun(batch=batch, tasks=tasks, drafts=drafts, patches=patches,
                       checkpoint=new_checkpoint, failures=failures)
