"""Decode landed webhook request bodies (batch or stream) into typed payloads.

A body is classified by its text, not by its content type, because senders
mislabel them: 'empty', 'json' (a parseable JSON object), 'invalid' (starts
like JSON but does not parse) or 'form' (URL-encoded pairs). Form pairs are
decoded into a ``map<string,string>``; JSON bodies stay text and are read with
JSON path functions by the jobs that need them. Bad bodies stay as flagged
rows so nothing is silently lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnflow.functions.text import strip

FORMAT_EMPTY = "empty"
FORMAT_JSON = "json"
FORMAT_INVALID = "invalid"
FORMAT_FORM = "form"

# A percent sign that two hexadecimal digits do not follow.
BROKEN_ESCAPE = "%(?![0-9A-Fa-f]{2})"
REPLACEMENT = "�"


def form_pairs(text: Column) -> Column:
    """URL-encoded ``k=v&...`` text as an array of (key, value) structs, in order.

    Split at the first '=', '+' read as space, percent escapes decoded as
    UTF-8. A pair with a malformed escape, or with escapes that are not UTF-8,
    keeps its raw text; empty keys are dropped.
    """
    def pair(p: Column) -> Column:
        parts = F.split(p, "=", 2)
        raw_k = F.get(parts, 0)
        raw_v = F.coalesce(F.get(parts, 1), F.lit(""))
        ok = ~p.rlike(BROKEN_ESCAPE) & ~_not_utf8(p)
        return F.struct(F.when(ok, F.try_url_decode(raw_k)).otherwise(raw_k).alias("key"),
                        F.when(ok, F.try_url_decode(raw_v)).otherwise(raw_v).alias("value"))

    return F.filter(F.transform(F.split(text, "&"), pair), lambda e: e["key"] != "")


def _not_utf8(text: Column) -> Column:
    """Whether decoding ``text`` puts the replacement character where the sender wrote none."""
    def replaced(t: Column) -> Column:
        return F.coalesce(F.try_url_decode(t).contains(REPLACEMENT), F.lit(False))
    return replaced(text) & replaced(F.regexp_replace(text, f"(?i)%EF%BF%BD|{REPLACEMENT}", "x"))


def pairs_to_map(pairs: Column) -> Column:
    """Pairs as a map in which a repeated key keeps its last value."""
    placed = F.array_sort(F.transform(pairs, lambda e, i: F.struct(e["key"].alias("key"), i.alias("at"),
                                                                   e["value"].alias("value"))))
    # Sorted by key and place, a pair is its key's last if another key, or nothing, follows.
    last = F.zip_with(placed, F.slice(placed, 2, F.size(placed)), lambda e, following: F.when(
        following.isNull() | (following["key"] != e["key"]), F.struct(e["key"].alias("key"), e["value"].alias("value"))))
    return F.map_from_entries(F.filter(last, lambda e: e.isNotNull()))


def with_form_map(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out`` = decoded form map of column ``text`` (NULL for NULL text).

    Decoding and de-duplication run in separate projections so the pair
    array is computed once per row.
    """
    tmp = f"_{out}_pairs"
    return (df.withColumn(tmp, form_pairs(F.col(text)))
            .withColumn(out, F.when(F.col(text).isNotNull(), pairs_to_map(F.col(tmp))))
            .drop(tmp))


def body_format(body: Column) -> Column:
    trimmed = strip(body)
    # The JSON functions stop after the first value. Text behind it shows once the body is
    # wrapped: whatever would close one of these wrappers early is an error in the other.
    is_object = (F.coalesce(F.json_array_length(F.concat(F.lit("["), trimmed, F.lit("]"))) == 1, F.lit(False))
                 & F.json_object_keys(F.concat(F.lit('{"body":'), trimmed, F.lit("}"))).isNotNull())
    return (F.when(body.isNull() | (trimmed == ""), F.lit(FORMAT_EMPTY))
            .when(trimmed.startswith("{") & is_object, F.lit(FORMAT_JSON))
            .when(trimmed.startswith("{"), F.lit(FORMAT_INVALID))
            .otherwise(F.lit(FORMAT_FORM)))


def ingest_webhooks(envelopes: DataFrame) -> DataFrame:
    """One decoded row per envelope: format, form fields, query fields and the JSON body."""
    d = envelopes.withColumn("format", body_format(F.col("body")))
    d = d.withColumn("_form_body", F.when(F.col("format") == FORMAT_FORM, F.col("body")))
    d = with_form_map(d, "_form_body", "fields")
    d = with_form_map(d, "query_form", "query_fields")
    decoded = F.struct("format", "fields", "query_fields",
                       F.when(F.col("format") == FORMAT_JSON, F.col("body")).alias("json_body"))
    return d.select("event_id", "received_at", "route", *materialized(decoded))


def materialized(struct: Column) -> list[Column]:
    """The fields of ``struct`` as columns, computed once per row.

    A filter on a derived column is normally pushed below the projection that
    derives it, re-evaluating the derivation for every reference (here: JSON
    parsing and form decoding). Emitting the struct through a one-row
    generator keeps later filters above it.
    """
    return [F.inline(F.array(struct))]


def payload_map(decoded: DataFrame) -> Column:
    """Form fields, or the top-level keys of a JSON body as text, for key lookups."""
    return F.coalesce(F.col("fields"),
                      F.from_json(F.col("json_body"), "map<string,string>"))


def write_decoded(decoded: DataFrame, path: str) -> None:
    """Write decoded payloads as a parquet table partitioned by route."""
    decoded.write.mode("overwrite").partitionBy("route").parquet(path)
