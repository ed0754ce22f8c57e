"""The call outcome registry: status listing, case-insensitive merge, and option checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnflow.functions.ranking import number_rows
from cairnflow.functions.text import strip
from cairnflow.functions.time import utc_ts
from cairnflow.operators.events import latest_registry


def registry_listing(registry: DataFrame) -> DataFrame:
    """Registry rows, active first, then by lower-cased and exact name."""
    active = F.coalesce(F.col("active"), F.lit(False))
    r = registry.select("tag_name", "action_type", active.alias("active"), "notes", "updated_at")
    return number_rows(r, [], [F.col("active").desc(), F.lower("tag_name").asc(), F.col("tag_name").asc()],
                       "listing_rank")


def described(registry: DataFrame) -> DataFrame:
    """Add what each outcome does: audience, prospect_path and, in words, effect.

    Outcomes are for prospecting unless their parameters say otherwise; an explicit JSON
    null means no audience, and then no effect.
    """
    params = F.from_json("action_params", "map<string,string>")
    stated = F.coalesce(F.map_contains_key("_params", "audience"), F.lit(False))
    path = F.try_element_at("_params", F.lit("prospect_path"))
    effect = F.when(F.col("prospect_path").isNull(), F.lit(" outcome; logged only, no path change")).otherwise(
        F.concat(F.lit(" outcome; moves path to "), "prospect_path"))
    return (registry.withColumn("_params", params)
            .withColumn("audience", F.when(stated, F.try_element_at("_params", F.lit("audience"))).otherwise("prospecting"))
            .withColumn("prospect_path", F.when(path != "", path)).drop("_params")
            .withColumn("effect", F.concat("audience", effect)))


def sync_registry(current: DataFrame, desired: DataFrame, retire: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Merge ``desired`` outcomes (tag_name, action_type, action_params) into the registry.

    A desired outcome replaces the row of exactly its name, or else the row that the events use
    for it: of all spellings, the one updated last. It becomes active, with its effect as a note. Other
    rows stay, also other spellings of a name; those named in ``retire`` (tag_name) turn inactive.
    """
    now, key = utc_ts(as_of), F.lower(strip(F.col("tag_name")))
    old = current.withColumn("_k", key)
    used = latest_registry(current).select("_key", F.col("tag_name").alias("_used"))
    want = desired.dropDuplicates(["tag_name"]).withColumn("_k", key)
    exact = current.select("tag_name", F.col("tag_name").alias("_exact"))
    want = (want.join(exact, "tag_name", "left").join(used, F.col("_k") == F.col("_key"), "left")
            .withColumn("_replaces", F.coalesce("_exact", "_used")))
    created = current.select(F.col("tag_name").alias("_replaces"), F.col("created_at").alias("_created"))
    replaced = described(want.join(created, "_replaces", "left")).select(
        "tag_name", "action_type", "action_params", F.lit(True).alias("active"), F.col("effect").alias("notes"),
        F.coalesce("_created", now).alias("created_at"), now.alias("updated_at"))
    gone = retire.select(key.alias("_k")).distinct().withColumn("_retired", F.lit(True))
    kept = (old.join(want.select(F.col("_replaces").alias("tag_name")), "tag_name", "left_anti").join(gone, "_k", "left"))
    leaves = F.coalesce("_retired", F.lit(False))
    return replaced.unionByName(kept.select(
        "tag_name", "action_type", "action_params", (F.col("active") & ~leaves).alias("active"),
        F.when(leaves, F.lit("retired")).otherwise(F.col("notes")).alias("notes"), "created_at",
        F.when(leaves, now).otherwise(F.col("updated_at")).alias("updated_at")))


def call_outcome_report(registry: DataFrame, calls: DataFrame) -> DataFrame:
    """Per outcome, in any spelling: what the registry says it does and how often it was logged.

    Outcomes that only one side knows are included. ``calls`` comes from ``apply_call_outcomes``.
    """
    applied = F.col("status") == "applied"
    logged = (calls.groupBy(F.coalesce(F.lower(strip("outcome")), F.lit("")).alias("outcome"), F.when(applied, F.col("record_id")).alias("_person"))
              .agg(F.count(F.lit(1)).alias("calls"), F.count_if(applied).alias("applied"))
              .groupBy("outcome").agg(F.sum("calls").alias("calls"), F.sum("applied").alias("applied"), F.count("_person").alias("people")))
    known = described(latest_registry(registry)).withColumnRenamed("_key", "outcome")
    return known.join(logged, "outcome", "full").select(
        "outcome", "tag_name", "active", "audience", "prospect_path", "effect",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("calls", "applied", "people")])


def check_options(bodies: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per write body: 'send', or 'hold' with the options that the catalog lacks.

    The CRM rejects a whole write over one unknown option, so a body is held as a whole.
    Attributes and titles compare exactly.
    """
    sent = F.from_json("body", "prospect_path array<struct<status:string>>, call_outcome array<struct<option:string>>, "
                               "form_filled array<struct<option:string>>")

    def used_options(attribute: str, key: str) -> Column:
        return F.transform(f"_b.{attribute}", lambda v: F.struct(F.lit(attribute).alias("attribute"), v[key].alias("title")))
    options = [used_options("prospect_path", "status"), used_options("call_outcome", "option"), used_options("form_filled", "option")]
    none = F.array().cast("array<struct<attribute:string,title:string>>")
    used = (bodies.select("record_id", sent.alias("_b"))
            .select("record_id", F.inline(F.concat(*[F.coalesce(o, none) for o in options]))).where(F.col("title").isNotNull()).distinct())
    unknown = (used.join(catalog.select("attribute", "title"), ["attribute", "title"], "left_anti")
               .groupBy("record_id").agg(F.sort_array(F.collect_set(F.concat_ws(": ", "attribute", "title"))).alias("missing")))
    return bodies.join(unknown, "record_id", "left").select(
        "record_id", F.when(F.col("missing").isNull(), "send").otherwise("hold").alias("verdict"),
        F.coalesce("missing", F.array().cast("array<string>")).alias("missing"), "body")


def options_to_create(checked: DataFrame) -> DataFrame:
    """Each missing option and how many writes it holds back."""
    return checked.select(F.explode("missing").alias("option")).groupBy("option").agg(F.count(F.lit(1)).alias("writes"))


def missing_options(patches: DataFrame, catalog: DataFrame,
                    attributes: dict[str, str] | None = None) -> DataFrame:
    """Select and multiselect values in pending patches that the option catalog lacks.

    ``attributes`` maps a patch column to its CRM attribute; the catalog has
    (attribute, title). Titles compare case-sensitively, as the CRM does.
    Returns attribute, title and how many patches carry it.
    """
    attributes = attributes or {"prospect_path": "prospect_path", "call_outcome": "call_outcome",
                                "form_option": "form_filled"}
    stacked = None
    for column, attribute in attributes.items():
        part = patches.select(F.lit(attribute).alias("attribute"), F.col(column).alias("title"))
        stacked = part if stacked is None else stacked.unionByName(part)
    counts = stacked.where(F.col("title").isNotNull()).groupBy("attribute", "title").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"))
    return counts.join(catalog.select("attribute", "title"), ["attribute", "title"], "left_anti")


REGISTRY_LISTING_SQL = """
SELECT tag_name, action_type, coalesce(active, false) AS active, notes, updated_at,
       CAST(row_number() OVER (ORDER BY coalesce(active, false) DESC, lower(tag_name), tag_name) AS BIGINT) AS listing_rank
FROM outcome_registry
"""
