from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cairnflow.jobs import streams
from cairnflow.operators import events
from cairnflow.sources.tables import Tables
from cairnflow.sources.webhooks import ingest_webhooks


def interrupted(attempt):
    raise RuntimeError("lost")


def test_stream_logs_equal_batch(spark, sf001):
    t = Tables(spark, sf001)
    decoded = ingest_webhooks(t.webhook_envelopes)
    audit = streams.stream_tag_audit_log(spark, sf001)
    want = events.tag_audit_log_rows(events.tag_sync(decoded, t.people))
    assert audit.count() == want.count()
    assert audit.select(want.columns).exceptAll(want).count() == 0
    fills = streams.stream_form_fill_log(spark, sf001)
    want = events.form_fill_log_rows(events.form_fill_activity(decoded, t.people))
    assert fills.count() == want.count() == t.webhook_envelopes.where("route = 'form'").count()
    parsed = fills.select("event_id", F.get_json_object("details", "$.form_name").alias("f"),
                          F.get_json_object("details", "$.recognised").alias("r"))
    assert parsed.where("r IS NULL").count() == 0
