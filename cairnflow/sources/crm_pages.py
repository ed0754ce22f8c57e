"""Landed CRM record pages: ingest, and flatten the wrapped attributes to typed columns.

A page is one JSON object per line, ``{"fetched_at": ..., "data": [record, ...]}``,
where a record is ``{"id": {"record_id": ...}, "values": {slug: [wrapper, ...]}}``.
Records are kept as ``VARIANT`` until flattening, which happens once, in a
single projection, so later filters reach plain typed columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The keys a scalar wrapper may carry its value under, in the order they are tried.
SCALAR_KEYS = ("value", "currency_value", "email_address", "full_name", "target_record_id")
SPARK_TYPES = {
    "text": "string", "number": "bigint", "checkbox": "boolean", "date": "date",
    "timestamp": "timestamp", "currency": "decimal(18,2)", "select": "string", "status": "string",
    "email": "string", "name": "string", "phone": "string", "ref": "string", "multiselect": "array<string>",
    "emails": "array<string>",
}


@dataclass(frozen=True)
class Attr:
    """One attribute of a flatten spec: CRM slug -> output column of a kind."""
    slug: str
    column: str
    kind: str = "text"
    key: str | None = None  # a named wrapper key read first (e.g. 'email_address')


def ingest_crm_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record id: the last-fetched copy, as (record_id, fetched_at, record VARIANT)."""
    pages = (spark.read.text(path)
             .select(F.input_file_name().alias("_file"), F.monotonically_increasing_id().alias("_line"),
                     F.try_parse_json("value").alias("_page"))
             .where(F.col("_page").isNotNull()))
    recs = pages.select(
        "_file", "_line",
        F.try_variant_get("_page", "$.fetched_at", "timestamp").alias("fetched_at"),
        F.posexplode(F.try_variant_get("_page", "$.data", "array<variant>")).alias("_pos", "record"))
    recs = recs.withColumn("record_id", F.try_variant_get("record", "$.id.record_id", "string"))
    order = F.struct(F.col("fetched_at").isNotNull(), "fetched_at", "_file", "_line", "_pos")
    return (recs.where(F.col("record_id").isNotNull())
            .groupBy("record_id")
            .agg(F.max_by(F.struct("fetched_at", "record"), order).alias("_r"))
            .select("record_id", "_r.fetched_at", "_r.record"))


def _first(record: Column, slug: str, path: str, dtype: str) -> Column:
    return F.try_variant_get(record, f"$.values['{slug}'][0]{path}", dtype)


def _scalar(record: Column, attr: Attr) -> Column:
    dtype = SPARK_TYPES[attr.kind]
    if attr.kind in ("status", "select"):
        keys = ([f".{attr.key}"] if attr.key else []) + [".status.title", ".option.title", ".value"]
    else:
        keys = ([f".{attr.key}"] if attr.key else []) + [f".{k}" for k in SCALAR_KEYS] + \
               [".status.title", ".option.title"]
    return F.coalesce(*[_first(record, attr.slug, k, dtype) for k in keys])


def _titles(record: Column, attr: Attr) -> Column:
    items = F.try_variant_get(record, f"$.values['{attr.slug}']", "array<variant>")
    titles = F.transform(items, lambda w: F.coalesce(
        F.try_variant_get(w, "$.option.title", "string"), F.try_variant_get(w, "$.status.title", "string")))
    titles = F.filter(titles, lambda t: t.isNotNull())
    plain = F.filter(F.transform(items, lambda w: F.try_variant_get(w, "$.value", "string")),
                     lambda t: t.isNotNull())
    return F.when(F.size(titles) > 0, titles).otherwise(F.when(items.isNotNull(), plain))


def _all_values(record: Column, attr: Attr) -> Column:
    items = F.try_variant_get(record, f"$.values['{attr.slug}']", "array<variant>")
    key = attr.key or "value"
    return F.filter(F.transform(items, lambda w: F.try_variant_get(w, f"$.{key}", "string")),
                    lambda t: t.isNotNull())


def flatten_crm_records(raw: DataFrame, spec: list[Attr], id_column: str = "record_id") -> DataFrame:
    """Unwrap every attribute of ``spec`` into one typed column; missing attributes are NULL."""
    cols = [F.col("record_id").alias(id_column)]
    for attr in spec:
        if attr.kind == "multiselect":
            value = _titles(F.col("record"), attr)
        elif attr.kind == "emails":
            value = _all_values(F.col("record"), attr)
        else:
            value = _scalar(F.col("record"), attr)
        cols.append(value.alias(attr.column))
    return raw.select(*cols)


# The people object's attributes, as the CRM names them, and where they land.
PEOPLE_SPEC: list[Attr] = [
    Attr("name", "full_name", "name", "full_name"),
    Attr("first_name", "first_name"),
    Attr("last_name", "last_name"),
    Attr("email_addresses", "email", "email", "email_address"),
    Attr("email_addresses", "emails", "emails", "email_address"),
    Attr("cell_phone", "cell_phone", "phone"),
    Attr("phone_numbers", "phone", "phone"),
    Attr("job_title", "job_title"),
    Attr("persona", "persona", "select"),
    Attr("company", "company_id", "ref", "target_record_id"),
    Attr("contact_owner", "contact_owner", "select"),
    Attr("prospect_path", "prospect_path", "status"),
    Attr("suppression", "suppression", "select"),
    Attr("active_marketing_contact", "active_marketing_contact", "checkbox"),
    Attr("active_cold_outreach_contact", "active_cold_outreach_contact", "checkbox"),
    Attr("do_not_migrate", "do_not_migrate", "checkbox"),
    Attr("exclude_reason", "exclude_reason"),
    Attr("last_path_change_date", "last_path_change_date", "date"),
    Attr("touch_count", "touch_count", "number"),
    Attr("call_outcome", "call_outcome", "select"),
    Attr("form_filled", "form_filled", "multiselect"),
    Attr("channel_contact_id", "channel_contact_id"),
    Attr("created_at", "created_at", "timestamp"),
]
