"""Structured Streaming jobs over landed webhook envelopes.

Envelopes are read as a file stream with a declared schema; people and the
outcome registry are static sides of stream-static joins. Each job
checkpoints its progress, so a stop and restart neither loses nor repeats an
event.

Contact state is the batch fold (``operators.state.fold_patches``) run as a
streaming aggregate in update mode: one state row per touched person, holding
the cumulative effect of all its events. Each micro-batch's updated rows are
written under their batch id (rewriting a replayed batch is idempotent), and
readers overlay the newest row per person on the fixed base people snapshot,
so touches are never added twice. Compaction merges the batches so far into one row per person. The audit and activity logs are separate
queries with their own checkpoints, so one failing does not stop the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cairnflow.operators import events, state
from cairnflow.schemas import WEBHOOK_ENVELOPES
from cairnflow.sinks.run_store import RunStore
from cairnflow.sources.webhooks import ingest_webhooks


def envelope_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(WEBHOOK_ENVELOPES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_path)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def stored_index(people: DataFrame, path: str) -> DataFrame:
    """The email index of ``people``, written once so that no micro-batch builds it anew."""
    index = events.people_email_index(people)
    index.write.mode("ignore").parquet(path)
    return people.sparkSession.read.schema(index.schema).parquet(path)


def start_contact_state(spark: SparkSession, landing_path: str, people: DataFrame, registry: DataFrame,
                        state_path: str, checkpoint_path: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the contact state stream; updated state rows land under ``state_path/batches/batch_id=N``."""
    decoded = ingest_webhooks(envelope_stream(spark, landing_path, max_files_per_trigger))
    out = state_path.rstrip("/")
    index = stored_index(people, f"{out}/email_index")
    folded = state.fold_patches(state.contact_patches(decoded, registry, people, index))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batches/batch_id={batch_id}")

    writer = (folded.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_path))
    return _trigger(writer, available_now).start()


def folded_state(spark: SparkSession, state_path: str) -> tuple[DataFrame, int]:
    """(the newest state row of every changed person, the last batch already compacted).

    Rows come from the last compaction and the micro-batches since. Older batches are not read.
    """
    out = state_path.rstrip("/")
    store = RunStore(spark, f"{out}/compacted")
    done = max((int(r.run_id) for r in store.runs()), default=-1)
    batches = spark.read.parquet(f"{out}/batches")
    newer = batches.where(F.col("batch_id") > done).select(*[c for c in batches.columns if c != "batch_id"], F.col("batch_id").cast("bigint").alias("batch_id"))
    rows = newer if done < 0 else store.latest("state").withColumn("batch_id", F.lit(done).cast("bigint")).unionByName(newer)
    cols = [c for c in rows.columns if c not in ("record_id", "batch_id")]
    return (rows.groupBy("record_id").agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_s"))
            .select("record_id", "_s.*")), done


def compact_contact_state(spark: SparkSession, state_path: str) -> bool:
    """Merge the micro-batches so far into one row per person; False if there are no new ones.

    The merged table appears in one step. A compaction that is interrupted leaves the
    batches as they were, and the stream may go on writing meanwhile.
    """
    batches = spark.read.parquet(f"{state_path.rstrip('/')}/batches")
    last = batches.agg(F.max("batch_id")).first()[0]
    rows, done = folded_state(spark, state_path)
    if last is None or last <= done:
        return False
    return RunStore(spark, f"{state_path.rstrip('/')}/compacted").publish(str(last), lambda attempt: attempt.write("state", rows))


def read_contact_state(spark: SparkSession, state_path: str, people: DataFrame) -> DataFrame:
    """The people table overlaid with the newest streamed state row per person."""
    return state.apply_folded(people, folded_state(spark, state_path)[0])


def start_tag_audit_log(spark: SparkSession, landing_path: str, people: DataFrame, log_path: str,
                        checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Append one webhook log row per tag envelope (ignored decisions included)."""
    decoded = ingest_webhooks(envelope_stream(spark, landing_path))
    rows = events.tag_audit_log_rows(events.tag_sync(decoded, people, index=stored_index(people, f"{checkpoint_path}-email-index")))
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", log_path) \
        .option("checkpointLocation", checkpoint_path)
    return _trigger(writer, available_now).start()


def start_form_fill_log(spark: SparkSession, landing_path: str, people: DataFrame, log_path: str,
                        checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Append one activity log row per form envelope, recognised or not."""
    decoded = ingest_webhooks(envelope_stream(spark, landing_path))
    rows = events.form_fill_log_rows(events.form_fill_activity(decoded, people, stored_index(people, f"{checkpoint_path}-email-index")))
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", log_path) \
        .option("checkpointLocation", checkpoint_path)
    return _trigger(writer, available_now).start()
