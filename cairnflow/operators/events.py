"""Webhook events to decisions and person changes.

Each job takes decoded envelopes (``sources.webhooks.ingest_webhooks``) and
returns one row per envelope of its route, so batch runs and streaming
micro-batches share the same code. Rule tables are plain data; they are
compiled into a single CASE expression that stays inside whole-stage codegen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnflow.functions.text import first_non_blank, norm_email, strip
from cairnflow.functions.time import utc_date
from cairnflow.operators.identity import people_email_index, resolve_identity, sent_record_id
from cairnflow.sources.webhooks import FORMAT_JSON, materialized, payload_map


@dataclass(frozen=True)
class Rule:
    """What one sequencer event (and, for category updates, one category) writes."""
    event_type: str
    category: str | None = None
    path: str | None = None
    cold_false: bool = False
    touch: int | None = None
    do_not_migrate: bool = False
    reason: str | None = None  # '{category}' is replaced by the event's category


# Sequencer events and reply categories that change a person. Anything else writes nothing.
SEQUENCER_RULES: tuple[Rule, ...] = (
    Rule("EMAIL_SENT", touch=1),
    Rule("SEQUENCE_COMPLETED", path="Cold/Retry Pending", cold_false=True),
    Rule("EMAIL_REPLIED", path="Engaged", cold_false=True),
    Rule("EMAIL_BOUNCED", cold_false=True, do_not_migrate=True, reason="sequencer hard bounce"),
    Rule("LEAD_UNSUBSCRIBED", path="Not Interested", cold_false=True),
    Rule("LEAD_CATEGORY_UPDATED", "Interested", path="Engaged", cold_false=True),
    Rule("LEAD_CATEGORY_UPDATED", "Meeting Request", path="Engaged", cold_false=True),
    Rule("LEAD_CATEGORY_UPDATED", "Information Request", path="Engaged", cold_false=True),
    Rule("LEAD_CATEGORY_UPDATED", "Not Interested", path="Not Interested", cold_false=True),
    Rule("LEAD_CATEGORY_UPDATED", "Do Not Contact", path="Not Interested", cold_false=True,
         do_not_migrate=True, reason="sequencer: Do Not Contact"),
    Rule("LEAD_CATEGORY_UPDATED", "Wrong Person", reason="sequencer category: {category} -- needs review"),
    Rule("LEAD_CATEGORY_UPDATED", "Uncategorizable by Ai",
         reason="sequencer category: {category} -- needs review"),
)

# Tracked forms (name as the marketing channel sends it -> option written to the person).
TRACKED_FORMS: dict[str, str] = {
    "Free Trial Sign Up": "Free Trial",
    "Newsletter Signup": "Newsletter",
    "Get the Guide": "Get the Guide",
    "Send Us a Message": "Contact Us",
    "RX Send Us a Message": "RX Contact Us",
}

DEFAULT_SERIES_ID = "15"
DEFAULT_MARKETING_TAG = "Marketing Contact"


_CUSTOM = "struct<crm_record_id:string>"
# Only the keys the sequencer rules read; everything else in the body is ignored.
SEQUENCER_BODY = (f"struct<event_type:string, category:string, custom_fields:{_CUSTOM}, "
                  f"lead:struct<custom_fields:{_CUSTOM}>, "
                  f"lead_data:struct<custom_fields:{_CUSTOM}, category:struct<name:string>>>")


# Fields of a logged call; other keys are ignored.
CALL_BODY = "struct<task_id:string, record_id:string, outcome:string, note:string, complete:string>"


def _rule_index(event: Column, category: Column) -> Column:
    """1-based index of the first rule matching (event, category), else NULL."""
    expr = None
    for i, rule in enumerate(SEQUENCER_RULES, start=1):
        cond = event == rule.event_type
        if rule.category is not None:
            cond = cond & (category == rule.category)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def _rule_attr(values: list, idx: Column, dtype: str) -> Column:
    return F.get(F.array(*[F.lit(v).cast(dtype) for v in values]), idx - 1)


def sequencer_event_patches(decoded: DataFrame) -> DataFrame:
    """One row per sequencer envelope: the change it makes, 'no_write', or 'ignored'."""
    spark = decoded.sparkSession
    body = F.from_json(F.col("json_body"), SEQUENCER_BODY)
    d = (decoded.where(F.col("route") == "sequencer")
         .select("event_id", "received_at", *materialized(F.struct(body.alias("_b")))))
    record_id = first_non_blank(F.col("_b.lead.custom_fields.crm_record_id"),
                                F.col("_b.lead_data.custom_fields.crm_record_id"),
                                F.col("_b.custom_fields.crm_record_id"))
    category = first_non_blank(F.col("_b.category"), F.col("_b.lead_data.category.name"))
    d = d.select("event_id", "received_at", *materialized(F.struct(
        record_id.alias("record_id"), F.col("_b.event_type").alias("event_type"), category.alias("category"))))
    d = d.withColumn("_rule", _rule_index(F.col("event_type"), F.col("category")))
    rules = SEQUENCER_RULES
    idx = F.when(F.col("record_id").isNotNull(), F.col("_rule"))
    day = F.when(_rule_attr([r.cold_false for r in rules], idx, "boolean"),
                 utc_date(F.col("received_at"), spark))
    reason = F.replace(_rule_attr([r.reason for r in rules], idx, "string"), F.lit("{category}"),
                       F.coalesce(F.col("category"), F.lit("")))
    return d.select(
        "event_id", "received_at", "record_id", "event_type", "category",
        F.when(F.col("record_id").isNull(), F.lit("ignored"))
        .when(F.col("_rule").isNotNull(), F.lit("patch")).otherwise(F.lit("no_write")).alias("disposition"),
        _rule_attr([r.path for r in rules], idx, "string").alias("prospect_path"),
        F.when(_rule_attr([r.cold_false for r in rules], idx, "boolean"), F.lit(False)).alias("cold_flag"),
        day.alias("path_date"),
        _rule_attr([r.touch for r in rules], idx, "bigint").alias("touch_delta"),
        F.when(_rule_attr([r.do_not_migrate for r in rules], idx, "boolean"), F.lit(True))
        .alias("do_not_migrate"),
        reason.alias("exclude_reason"),
    )


def _tag_values(fields: Column) -> tuple[Column, Column]:
    """(tags, present): trimmed non-blank tags, and whether a tags field was sent at all."""
    plain = F.try_element_at(fields, F.lit("contact[tags]"))
    indexed = F.map_values(F.map_filter(fields, lambda k, v: k.startswith("contact[tags][")))
    raw = F.when(plain.isNotNull(), F.split(plain, ",")).otherwise(indexed)
    tags = F.filter(F.transform(raw, lambda t: strip(t)), lambda t: t != "")
    present = plain.isNotNull() | (F.size(indexed) > 0)
    return tags, F.coalesce(present, F.lit(False))


def tag_sync(decoded: DataFrame, people: DataFrame, series_id: str = DEFAULT_SERIES_ID,
             tag: str = DEFAULT_MARKETING_TAG, index: DataFrame | None = None) -> DataFrame:
    """One decision per tag envelope: 'ok' with 'added' or 'removed', or 'ignored' with why."""
    spark = decoded.sparkSession
    d = decoded.where(F.col("route") == "tag")
    fields = F.coalesce(F.col("fields"), F.create_map().cast("map<string,string>"))
    tags, present = _tag_values(fields)
    series = strip(F.coalesce(F.try_element_at(fields, F.lit("seriesid")), F.lit("")))
    raw_email = first_non_blank(F.try_element_at(fields, F.lit("contact[email]")),
                                F.try_element_at(fields, F.lit("email")))
    d = d.select(
        "event_id", "received_at",
        (series != series_id if series_id else F.lit(False)).alias("_bad_series"),
        series.alias("_series"),
        (~present).alias("_no_tags"),
        F.exists(tags, lambda t: F.lower(t) == tag.lower()).alias("_added"),
        sent_record_id(F.try_element_at(fields, F.lit("contact[fields][crm_record_id]"))).alias("sent_id"),
        F.lower(strip(raw_email)).alias("email"),
    )
    r = resolve_identity(d, people, index)
    gated = F.col("_bad_series") | F.col("_no_tags")
    ok = ~gated & F.col("record_id").isNotNull()
    status = F.when(ok, F.lit("ok")).otherwise(F.lit("ignored"))
    action = (F.when(F.col("_bad_series"), F.lit("unexpected_seriesid"))
              .when(F.col("_no_tags"), F.lit("no_tags_field"))
              .when(F.col("record_id").isNull(), F.col("matched_by"))
              .when(F.col("_added"), F.lit("added")).otherwise(F.lit("removed")))
    return r.select(
        "event_id", "received_at", status.alias("status"), action.alias("action"),
        F.when(ok, F.col("record_id")).alias("record_id"),
        F.when(ok, F.col("matched_by")).alias("matched_by"),
        F.when(ok, F.when(F.col("_added"), F.lit("In Outreach")).otherwise(F.lit("Cold/Retry Pending")))
        .alias("prospect_path"),
        F.when(ok, F.col("_added")).alias("marketing_flag"),
        F.when(ok, utc_date(F.col("received_at"), spark)).alias("path_date"),
        F.when(F.col("_bad_series"), F.concat(F.lit("seriesid="), F.col("_series"))).alias("detail"),
    )


def tag_identity(decoded: DataFrame, people: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Identity resolution for every tag envelope (no gates applied)."""
    fields = F.coalesce(F.col("fields"), F.create_map().cast("map<string,string>"))
    raw_email = first_non_blank(F.try_element_at(fields, F.lit("contact[email]")),
                                F.try_element_at(fields, F.lit("email")))
    d = decoded.where(F.col("route") == "tag").select(
        "event_id",
        sent_record_id(F.try_element_at(fields, F.lit("contact[fields][crm_record_id]"))).alias("sent_id"),
        F.lower(strip(raw_email)).alias("email"))
    return resolve_identity(d, people, index).select("event_id", "sent_id", "email", "record_id", "matched_by")


def tag_list_adds(decisions: DataFrame, list_slug: str = "marketing_targets") -> DataFrame:
    """People whose marketing tag was added, with the first time it was added."""
    return (decisions.where((F.col("status") == "ok") & (F.col("action") == "added"))
            .groupBy("record_id").agg(F.min("received_at").alias("first_added_at"))
            .select(F.lit(list_slug).alias("list_slug"), "record_id", "first_added_at"))


def _tracked_form(text: Column) -> Column:
    """The tracked (form, option) that ``text`` names, in any case: a form's own name counts before an option."""
    forms = F.array(*[F.struct(F.lit(form).alias("form"), F.lit(option).alias("option"))
                      for form, option in TRACKED_FORMS.items()])
    spelled = F.lower(strip(text))
    by_name = F.filter(forms, lambda f: F.lower(f["form"]) == spelled)
    by_option = F.filter(forms, lambda f: F.lower(f["option"]) == spelled)
    return F.get(F.concat(by_name, by_option), 0)


def form_fill_activity(decoded: DataFrame, people: DataFrame,
                       index: DataFrame | None = None) -> DataFrame:
    """One row per form envelope: the canonical form, the person, and whether to add the option."""
    index = index if index is not None else people_email_index(people)
    d = decoded.where(F.col("route") == "form")
    body = payload_map(d)
    q = F.col("query_fields")

    def get(m: Column, key: str) -> Column:
        return F.try_element_at(m, F.lit(key))

    form_raw = first_non_blank(get(q, "form"), get(body, "form"), get(body, "form_name"),
                               get(body, "form[name]"), get(body, "contact[form]"))
    raw_email = first_non_blank(get(body, "contact[email]"), get(body, "email"))
    d = d.select("event_id", "received_at", form_raw.alias("form_raw"),
                 F.lower(strip(raw_email)).alias("email"),
                 body.alias("_payload"))
    d = d.withColumn("_form", _tracked_form(F.col("form_raw"))).withColumn("_canonical", F.col("_form.form"))
    lookup = F.col("_canonical").isNotNull() & F.col("email").isNotNull()
    idx = index.select(F.col("email").alias("_idx_email"), F.col("record_id").alias("_idx_id"))
    j = d.join(idx, lookup & (F.col("email") == F.col("_idx_email")), "left")
    reason = (F.when(F.col("form_raw").isNull(), F.lit("no_form"))
              .when(F.col("_canonical").isNull(), F.lit("unknown_form"))
              .when(F.col("email").isNull(), F.lit("no_email"))
              .when(F.col("_idx_id").isNull(), F.lit("no_match")))
    option = F.col("_form.option")
    return j.select(
        "event_id", "received_at", "form_raw",
        F.coalesce(F.col("_canonical"), F.col("form_raw")).alias("form_name"),
        F.col("_canonical").isNotNull().alias("recognised"),
        "email",
        F.col("_idx_id").alias("record_id"),
        F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("partial")).alias("status"),
        reason.alias("reason"),
        F.when(reason.isNull(), option).alias("option_added"),
        option.alias("_option"),
        "_payload",
    )


def form_fill_log_rows(fills: DataFrame) -> DataFrame:
    """Activity log rows for form fills, recognised or not, with a JSON details object."""
    details = F.to_json(
        F.struct(F.col("form_name"), F.col("_option").alias("option"),
                 F.col("recognised"), F.col("record_id"),
                 F.coalesce(F.col("_payload"), F.create_map().cast("map<string,string>")).alias("raw_payload")),
        {"ignoreNullFields": "false"})
    return fills.select(
        "event_id", F.lit("marketing").alias("source"), F.lit("form_fill").alias("event_type"),
        F.when(F.col("email") != "", F.col("email")).alias("contact_email"),
        F.col("received_at").alias("timestamp"), details.alias("details"))


def tag_audit_log_rows(decisions: DataFrame, source: str = "marketing_tags") -> DataFrame:
    """Webhook log rows for tag decisions, ignored ones included."""
    return decisions.select("event_id", F.lit(source).alias("source"), "status", "action",
                            "record_id", "matched_by", "detail", "received_at")


def latest_registry(registry: DataFrame) -> DataFrame:
    """One registry row per trimmed, lower-cased name: the latest updated_at, then greatest name."""
    key = F.lower(strip(F.col("tag_name")))
    return (registry.withColumn("_key", key)
            .groupBy("_key")
            .agg(F.max_by(F.struct("tag_name", "active", "action_params"),
                          F.struct(F.col("updated_at").isNotNull(), F.col("updated_at"),
                                   F.col("tag_name"))).alias("r"))
            .select("_key", "r.tag_name", "r.active", "r.action_params"))


def apply_call_outcomes(decoded: DataFrame, registry: DataFrame, people: DataFrame) -> DataFrame:
    """One row per call envelope with valid JSON: its registry status and the changes it causes."""
    spark = decoded.sparkSession
    d = decoded.where((F.col("route") == "call") & (F.col("format") == FORMAT_JSON))
    call = F.from_json(F.col("json_body"), CALL_BODY)
    d = d.select("event_id", "received_at", *materialized(F.struct(
        call["task_id"].alias("task_id"), call["record_id"].alias("record_id"),
        call["outcome"].alias("outcome"), call["note"].alias("note"), call["complete"].alias("_complete"))))
    reg = latest_registry(registry)
    j = d.join(reg, F.lower(strip(F.col("outcome"))) == F.col("_key"), "left")
    ids = people.select(F.col("record_id").alias("_pid"))
    j = j.join(ids, F.col("record_id") == F.col("_pid"), "left")
    status = (F.when(F.col("_key").isNull(), F.lit("unknown_outcome"))
              .when(~F.coalesce(F.col("active"), F.lit(False)), F.lit("inactive_outcome"))
              .when(F.col("_pid").isNull(), F.lit("unknown_person"))
              .otherwise(F.lit("applied")))
    applied = status == "applied"
    path = F.get_json_object(F.col("action_params"), "$.prospect_path")
    has_note = F.coalesce(strip(F.col("note")) != "", F.lit(False))
    task_given = F.coalesce(F.col("task_id") != "", F.lit(False))
    complete = task_given & ~F.coalesce(F.lower(F.col("_complete")) == "false", F.lit(False))
    return j.select(
        "event_id", "received_at", "task_id", "record_id", "outcome", "note",
        status.alias("status"),
        F.when(applied, F.col("tag_name")).alias("call_outcome"),
        F.when(applied, path).alias("prospect_path"),
        F.when(applied & path.isNotNull(), utc_date(F.col("received_at"), spark)).alias("path_date"),
        F.when(applied & has_note, F.concat(F.lit("Call outcome: "), F.col("outcome"))).alias("note_title"),
        F.when(applied, complete).alias("complete_task"),
    )


def call_outcome_notes(calls: DataFrame) -> DataFrame:
    """Notes that applied calls add to people, one per call with a note."""
    return (calls.where((F.col("status") == "applied") & F.col("note_title").isNotNull())
            .select("event_id", "record_id", F.col("note_title").alias("title"),
                    F.col("note").alias("content"), F.col("received_at").alias("created_at")))

