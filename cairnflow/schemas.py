"""Declared schemas of the CRM tables, logs and landed webhook bodies.

Tables are always read with these schemas, so a file that drifts fails at the
scan instead of producing silently different types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
B = T.BooleanType()
TS = T.TimestampType()
D = T.DateType()
L = T.LongType()
MONEY = T.DecimalType(18, 2)
STRINGS = T.ArrayType(S)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PEOPLE = _struct(
    ("record_id", S), ("full_name", S), ("first_name", S), ("last_name", S), ("email", S),
    ("emails", STRINGS), ("cell_phone", S), ("phone", S), ("job_title", S), ("persona", S),
    ("company_id", S), ("contact_owner", S), ("prospect_path", S), ("suppression", S),
    ("active_marketing_contact", B), ("active_cold_outreach_contact", B), ("do_not_migrate", B),
    ("exclude_reason", S), ("last_path_change_date", D), ("touch_count", L), ("call_outcome", S),
    ("form_filled", STRINGS), ("channel_contact_id", S), ("created_at", TS),
)

COMPANIES = _struct(("company_id", S), ("name", S), ("vertical", S), ("employee_range", S))

CAMPAIGNS = _struct(
    ("campaign_id", S), ("name", S), ("budget", MONEY), ("start_date", D), ("end_date", D),
    ("status", S), ("type", STRINGS), ("event_details", S), ("target_list_slug", S),
)

DEALS = _struct(
    ("deal_id", S), ("name", S), ("campaign_id", S), ("stage", S),
    ("value", MONEY), ("arr", MONEY), ("implementation", MONEY),
)

LIST_ENTRIES = _struct(
    ("entry_id", S), ("list_slug", S), ("parent_record_id", S), ("created_at", TS),
    ("attended_event", B), ("meeting_scheduled", B), ("follow_up_status", S),
    ("source", STRINGS), ("notes", S), ("status", S),
)

LINK = T.StructType([T.StructField("object", S, True), T.StructField("record_id", S, True)])

TASKS = _struct(
    ("task_id", S), ("content_plaintext", S), ("content", S), ("deadline_at", S),
    ("is_completed", B), ("created_at", TS), ("assignees", STRINGS),
    ("linked_records", T.ArrayType(LINK)),
)

CONTACT_NOTES = _struct(("note_id", S), ("record_id", S), ("title", S), ("content", S), ("created_at", TS))

ACTIVITY_LOG = _struct(
    ("event_id", L), ("source", S), ("event_type", S), ("contact_email", S),
    ("timestamp", TS), ("details", S),
)

WEBHOOK_ENVELOPES = _struct(
    ("event_id", L), ("received_at", TS), ("route", S), ("content_type", S),
    ("query_form", S), ("body", S),
)

WEBHOOK_LOG = _struct(
    ("event_id", L), ("source", S), ("status", S), ("action", S), ("record_id", S),
    ("matched_by", S), ("detail", S), ("received_at", TS),
)

ROTATION_LOG = _struct(("record_id", S), ("channel", S), ("action", S), ("run_date", D), ("created_at", TS))

OUTCOME_REGISTRY = _struct(
    ("tag_name", S), ("action_type", S), ("action_params", S), ("active", B), ("notes", S),
    ("created_at", TS), ("updated_at", TS),
)

BATCH_CHECKPOINT = _struct(
    ("contact_record_id", S), ("name", S), ("company", S), ("batch_date", D), ("rep", S),
)

DRAFTS = _struct(
    ("task_id", S), ("contact_record_id", S), ("sequence_position", S), ("subject", S),
    ("body", S), ("created_at", TS),
)

CHANNEL_CONTACTS = _struct(("row_id", L), ("channel_contact_id", S), ("email", S), ("tagged", B))

EMAILS = _struct(("email_id", L), ("record_id", S), ("subject", S), ("direction", S), ("sent_at", TS))

OPTION_CATALOG = _struct(("option_id", L), ("attribute", S), ("title", S))

CRM_PAGES = _struct(("page_id", L), ("object", S), ("fetched_at", TS), ("body", S))

TABLES: dict[str, T.StructType] = {
    "people": PEOPLE,
    "companies": COMPANIES,
    "campaigns": CAMPAIGNS,
    "deals": DEALS,
    "list_entries": LIST_ENTRIES,
    "tasks": TASKS,
    "contact_notes": CONTACT_NOTES,
    "activity_log": ACTIVITY_LOG,
    "webhook_envelopes": WEBHOOK_ENVELOPES,
    "webhook_log": WEBHOOK_LOG,
    "rotation_log": ROTATION_LOG,
    "outcome_registry": OUTCOME_REGISTRY,
    "channel_contacts": CHANNEL_CONTACTS,
    "emails": EMAILS,
    "option_catalog": OPTION_CATALOG,
    "crm_pages": CRM_PAGES,
}
