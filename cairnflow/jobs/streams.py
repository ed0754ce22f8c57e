"""Streaming jobs over a folder of tables: each takes (spark, tables_dir), runs its stream to
completion over the landed envelopes (available-now trigger) and returns what it wrote.

Outputs and checkpoints go below the session's shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cairnflow.operators import state
from cairnflow.schemas import ACTIVITY_LOG, WEBHOOK_LOG
from cairnflow.session import checkpoint_dir
from cairnflow.sources.tables import Tables
from cairnflow.streaming import webhooks as sw


def _run_dir(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark)}/cairnflow/streams/{name}/{uuid.uuid4().hex}"


def _landing(tables_dir: str) -> str:
    # The envelope table is one landed file; a glob lets the file stream read it.
    return f"{tables_dir.rstrip('/')}/webhook_envelopes*.parquet"


def stream_contact_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    run = _run_dir(spark, "contact_state")
    q = sw.start_contact_state(spark, _landing(tables_dir), t.people, t.outcome_registry,
                               f"{run}/state", f"{run}/checkpoint")
    q.awaitTermination()
    sw.compact_contact_state(spark, f"{run}/state")
    return sw.read_contact_state(spark, f"{run}/state", t.people).select(*state.STATE_COLUMNS)


def stream_tag_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    run = _run_dir(spark, "tag_audit_log")
    q = sw.start_tag_audit_log(spark, _landing(tables_dir), t.people, f"{run}/log", f"{run}/checkpoint")
    q.awaitTermination()
    return spark.read.schema(WEBHOOK_LOG).parquet(f"{run}/log")


def stream_form_fill_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    run = _run_dir(spark, "form_fill_log")
    q = sw.start_form_fill_log(spark, _landing(tables_dir), t.people, f"{run}/log", f"{run}/checkpoint")
    q.awaitTermination()
    return spark.read.schema(ACTIVITY_LOG).parquet(f"{run}/log")
