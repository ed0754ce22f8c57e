"""Person state: the patch table and its fold into the people table.

A patch row is one change to one person; NULL in a field means "leave it".
The fold is a single mergeable aggregate per record_id (latest non-NULL value
per field, summed touches, accumulated form options), so it gives the same
answer however the patches are split, ordered or streamed, and a person with
many events (a shared address) is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnflow.operators import events

# Person fields a patch may set; the latest non-NULL value wins.
SETTABLE_FIELDS = (
    "prospect_path", "last_path_change_date", "active_marketing_contact",
    "active_cold_outreach_contact", "do_not_migrate", "exclude_reason", "call_outcome",
)
PATCH_COLUMNS = ("record_id", "event_ts", "event_id", "origin") + SETTABLE_FIELDS + ("touch_delta", "form_option")
STATE_COLUMNS = ("record_id",) + SETTABLE_FIELDS + ("touch_count", "form_filled")

_TYPES = {
    "prospect_path": "string", "last_path_change_date": "date", "active_marketing_contact": "boolean",
    "active_cold_outreach_contact": "boolean", "do_not_migrate": "boolean", "exclude_reason": "string",
    "call_outcome": "string", "touch_delta": "bigint", "form_option": "string",
}


def as_patches(df: DataFrame, origin: str, ts: str = "received_at", **fields: Column | str) -> DataFrame:
    """Shape any change rows into the patch table; fields not given are NULL."""
    cols = [F.col("record_id").cast("string").alias("record_id"), F.col(ts).alias("event_ts"),
            F.col("event_id").cast("bigint").alias("event_id"), F.lit(origin).alias("origin")]
    for name in SETTABLE_FIELDS + ("touch_delta", "form_option"):
        value = fields.get(name)
        if isinstance(value, str):
            value = F.col(value)
        cols.append((value if value is not None else F.lit(None)).cast(_TYPES[name]).alias(name))
    return df.select(*cols)


def contact_patches(decoded: DataFrame, registry: DataFrame, people: DataFrame,
                    index: DataFrame | None = None) -> DataFrame:
    """Every change the webhook feeds make to people, one row per changing event."""
    index = index if index is not None else events.people_email_index(people)
    seq = events.sequencer_event_patches(decoded).where(F.col("disposition") == "patch")
    tags = events.tag_sync(decoded, people, index=index).where(F.col("status") == "ok")
    forms = events.form_fill_activity(decoded, people, index).where(F.col("status") == "ok")
    calls = events.apply_call_outcomes(decoded, registry, people).where(F.col("status") == "applied")
    return stack_patches(seq, tags, forms, calls)


def stack_patches(seq: DataFrame, tags: DataFrame, forms: DataFrame, calls: DataFrame) -> DataFrame:
    """The patch table from the changing decisions of each feed."""
    return (as_patches(seq, "sequencer", prospect_path="prospect_path", last_path_change_date="path_date",
                       active_cold_outreach_contact="cold_flag", do_not_migrate="do_not_migrate",
                       exclude_reason="exclude_reason", touch_delta="touch_delta")
            .unionByName(as_patches(tags, "tag", prospect_path="prospect_path",
                                    last_path_change_date="path_date",
                                    active_marketing_contact="marketing_flag"))
            .unionByName(as_patches(forms, "form", form_option="option_added"))
            .unionByName(as_patches(calls, "call", prospect_path="prospect_path",
                                    last_path_change_date="path_date", call_outcome="call_outcome")))


def fold_patches(patches: DataFrame) -> DataFrame:
    """One row per record_id with the net effect of its patches (mergeable, order-free)."""
    order = F.struct(F.col("event_ts"), F.col("event_id"))
    aggs = [F.max_by(F.col(f), F.when(F.col(f).isNotNull(), order)).alias(f) for f in SETTABLE_FIELDS]
    aggs += [F.sum("touch_delta").alias("touch_sum"),
             F.collect_set("form_option").alias("new_options")]
    return patches.groupBy("record_id").agg(*aggs)


def _overlaid(c: str) -> Column:
    """Column ``c`` after the folded change, over a join of people with ``_new_`` columns."""
    if c in SETTABLE_FIELDS:
        return F.coalesce(F.col(f"_new_{c}"), F.col(c))
    if c == "touch_count":
        return (F.when(F.col("_new_touch_sum").isNotNull(),
                       F.coalesce(F.col(c), F.lit(0)) + F.col("_new_touch_sum")).otherwise(F.col(c))
                .cast("bigint"))
    if c == "form_filled":
        added = F.coalesce(F.size("_new_new_options"), F.lit(0)) > 0
        return F.when(added, F.array_union(F.coalesce(F.col(c), F.array().cast("array<string>")),
                                           F.col("_new_new_options"))).otherwise(F.col(c))
    return F.col(c)


def _with_folded(people: DataFrame, folded: DataFrame, how: str) -> DataFrame:
    f = folded.select("record_id", *[F.col(c).alias(f"_new_{c}") for c in folded.columns if c != "record_id"])
    return people.join(f, "record_id", how)


def apply_folded(people: DataFrame, folded: DataFrame) -> DataFrame:
    """Overlay folded changes on the people table; every people column is kept."""
    j = _with_folded(people, folded, "left")
    return j.select(*[_overlaid(c).alias(c) for c in people.columns])


def contact_state(people: DataFrame, patches: DataFrame) -> DataFrame:
    """The people table with all patches applied; patches for unknown people are dropped."""
    return apply_folded(people, fold_patches(patches))


def _wrap(key: str, value: Column) -> Column:
    return F.array(F.struct(value.alias(key)))


def _write_bodies(j: DataFrame) -> DataFrame:
    """CRM write bodies from rows holding the stored fields and the new ones (``_s_`` prefix)."""
    def changed(c: str) -> Column:
        if c == "form_filled":
            return ~F.sort_array(F.coalesce(F.col(c), F.array().cast("array<string>"))).eqNullSafe(
                F.sort_array(F.coalesce(F.col(f"_s_{c}"), F.array().cast("array<string>"))))
        return ~F.col(c).eqNullSafe(F.col(f"_s_{c}"))

    parts = []
    for c in STATE_COLUMNS[1:]:
        new = F.col(f"_s_{c}")
        if c == "prospect_path":
            body = _wrap("status", new)
        elif c == "call_outcome":
            body = _wrap("option", new)
        elif c == "form_filled":
            body = F.transform(new, lambda option: F.struct(option.alias("option")))
        elif c == "last_path_change_date":
            body = _wrap("value", F.date_format(new, "yyyy-MM-dd"))
        else:
            body = _wrap("value", new)
        parts.append(F.when(changed(c), body).alias(c))
    any_change = F.lit(False)
    for c in STATE_COLUMNS[1:]:
        any_change = any_change | changed(c)
    return j.where(any_change).select("record_id", F.to_json(F.struct(*parts)).alias("body"))


def export_patches(people: DataFrame, state: DataFrame) -> DataFrame:
    """CRM write bodies for people whose state differs from the stored row (changed fields only)."""
    s = state.select(*[F.col(c).alias(f"_s_{c}") for c in STATE_COLUMNS])
    j = people.select(*STATE_COLUMNS).join(s, F.col("record_id") == F.col("_s_record_id"), "inner")
    return _write_bodies(j)


def export_pending(people: DataFrame, patches: DataFrame) -> DataFrame:
    """The same write bodies as ``export_patches(people, contact_state(people, patches))``.

    Only patched people can change, so people meets the folded patches once,
    in an inner join, and the stored and new values sit side by side in one
    row: no second pass over people and no join of people with itself.
    """
    return export_folded(people, fold_patches(patches))


def export_folded(people: DataFrame, folded: DataFrame) -> DataFrame:
    """CRM write bodies from patches that are already folded per person."""
    j = _with_folded(people.select(*STATE_COLUMNS), folded, "inner")
    return _write_bodies(j.select(*STATE_COLUMNS, *[_overlaid(c).alias(f"_s_{c}") for c in STATE_COLUMNS[1:]]))
