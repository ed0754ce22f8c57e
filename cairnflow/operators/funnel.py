"""How people move through the funnel, and what became of those pushed to the sequencer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairnflow.functions.sequences import with_previous
from cairnflow.functions.time import utc_date

# The sequencer event that counts for each column of the results.
RESULT_EVENTS = {
    "mailed": "EMAIL_SENT", "replied": "EMAIL_REPLIED", "bounced": "EMAIL_BOUNCED",
    "unsubscribed": "LEAD_UNSUBSCRIBED", "completed": "SEQUENCE_COMPLETED",
}


def funnel_moves(people: DataFrame, patches: DataFrame) -> DataFrame:
    """Per pair of funnel stages and origin: how often people moved, and how many did.

    A move is a patch that sets another path than the person had at that moment, starting from
    the stored one; NULL is a stage of its own. Patches of unknown people are dropped.
    """
    stored = people.select("record_id", F.col("prospect_path").alias("_stored"))
    steps = (patches.where(F.col("prospect_path").isNotNull())
             .select("record_id", "event_ts", "event_id", "origin", "prospect_path", F.to_date("event_ts").alias("_day"))
             .join(stored, "record_id").checkpoint())  # decoding the webhooks costs far more than these few columns
    steps = with_previous(steps, "record_id", "_day", ["event_ts", "event_id"], "prospect_path", "_before")
    steps = steps.withColumn("from_path", F.when(F.col("_before").isNull(), F.col("_stored")).otherwise(F.col("_before.prospect_path")))
    moved = steps.where(~F.col("from_path").eqNullSafe(F.col("prospect_path")))
    return (moved.groupBy("from_path", F.col("prospect_path").alias("to_path"), "origin", "record_id").count()
            .groupBy("from_path", "to_path", "origin")
            .agg(F.sum("count").cast("bigint").alias("moves"), F.count(F.lit(1)).cast("bigint").alias("people")))


def sequencer_results(rotation_log: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per week of pushes to the sequencer: how many led to each kind of event.

    An event belongs to the person's latest push up to its UTC day. Only the day matters, so
    events are first reduced to one row per person, day and type: however often a person's
    events arrive, few rows are left to put in order.
    """
    pushes = (rotation_log.where((F.col("channel") == "sequencer") & (F.col("action") == "push"))
              .select("record_id", F.col("run_date").alias("day")).distinct()
              .select("record_id", "day", F.col("day").alias("push"), F.lit(None).cast("string").alias("event_type")))
    happened = (decisions.where(F.col("record_id").isNotNull() & F.col("event_type").isin(*RESULT_EVENTS.values()))
                .select("record_id", utc_date(F.col("received_at"), decisions.sparkSession).alias("day"), "event_type").distinct()
                .select("record_id", "day", F.lit(None).cast("date").alias("push"), "event_type"))
    so_far = Window.partitionBy("record_id").orderBy("day", F.col("push").isNull())
    placed = pushes.unionByName(happened).withColumn("push", F.last("push", ignorenulls=True).over(so_far)).where(F.col("push").isNotNull())
    each = placed.groupBy("record_id", "push").agg(
        *[F.max(F.coalesce(F.col("event_type") == event, F.lit(False))).alias(name) for name, event in RESULT_EVENTS.items()])
    weeks = each.groupBy(F.date_trunc("week", "push").cast("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("pushed"), *[F.count_if(name).alias(name) for name in RESULT_EVENTS])
    return weeks.withColumn("reply_rate", F.col("replied") / F.col("pushed"))
