"""Webhook runs: one row per envelope, tables that agree with the separate jobs, and retries that repeat nothing."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from cairnflow.operators import state
from cairnflow.sinks.run_store import RunStore
from cairnflow.sources.tables import Tables


def same(a, b):
    assert a.columns == b.columns and a.count() == b.count()
    assert a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_failed_run_leaves_nothing(spark, scratch_dir):
    store, rows = RunStore(spark, scratch_dir), spark.range(3)

    def fails(attempt):
        attempt.write("log", rows)
        raise RuntimeError("lost")
    with pytest.raises(RuntimeError):
        store.publish("day", fails)
    assert store.runs() == [] and store.appended("log", rows).count() == 3
    assert store.publish("day", lambda attempt: attempt.write("log", rows))
    assert not store.publish("day", fails)
    store.publish("next", lambda attempt: attempt.write("log", rows.limit(0)))
    assert store.appended("log", rows).count() == 6 and store.latest("log").count() == 0


def test_every_option_has_its_own_wrapper(spark, sf001):
    people = Tables(spark, sf001).people
    one = people.limit(1).withColumn("form_filled", F.array(F.lit("Free Trial"))).checkpoint()
    patches = state.as_patches(one.select("record_id", F.lit(1).alias("event_id"), F.current_timestamp().alias("received_at")),
                               "form", form_option=F.lit("Contact Us"))
    body = json.loads(state.export_pending(one, patches).first().body)
    assert body == {"form_filled": [{"option": "Free Trial"}, {"option": "Contact Us"}]}
