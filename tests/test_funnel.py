"""Funnel moves and sequencer results against plain loops over the same events, and their laws."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cairnflow.functions.sequences import with_previous, with_total_before
from cairnflow.operators import events, funnel
from cairnflow.sources.tables import Tables
from cairnflow.sources.webhooks import ingest_webhooks


def test_rows_look_back_across_chunks(spark):
    rows = [(key, n // 7, n, None if n % 5 == 0 else n % 3) for key in "ab" for n in range(40)]
    df = spark.createDataFrame(rows, "key string, chunk int, n int, v int")
    got = {(r.key, r.n): r.p for r in with_previous(df, "key", "chunk", ["n"], "v", "p").collect()}
    assert all((got[k, n] is None) if n == 0 else got[k, n].v == rows[n - 1][3] for k, _, n, _ in rows)
    sums = {(r.key, r.n): r.s for r in with_total_before(df, "key", "chunk", ["n"], "n", "s").collect()}
    assert all(sums[k, n] == sum(range(n)) for k, _, n, _ in rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_sequencer_results(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    t = Tables(spark, path)
    pushes = defaultdict(set)
    for r in t.rotation_log.where("channel = 'sequencer' and action = 'push'").collect():
        pushes[r.record_id].add(r.run_date)
    found = {(who, day): set() for who, days in pushes.items() for day in days}
    decisions = events.sequencer_event_patches(ingest_webhooks(t.webhook_envelopes))
    for r in decisions.where("record_id is not null").select("record_id", "event_type", F.to_date("received_at").alias("day")).collect():
        before = [d for d in pushes.get(r.record_id, ()) if d <= r.day]
        if before:
            found[r.record_id, max(before)].add(r.event_type)
    weeks = defaultdict(Counter)
    for (_, day), types in found.items():
        week = weeks[day - dt.timedelta(days=day.weekday())]
        week.update(["pushed", *(name for name, event in funnel.RESULT_EVENTS.items() if event in types)])
    got = {r.week_start: r for r in funnel.sequencer_results(t.rotation_log, decisions).collect()}
    assert {week: tuple(r)[1:7] for week, r in got.items()} == {
        week: tuple(n[c] for c in ("pushed", *funnel.RESULT_EVENTS)) for week, n in weeks.items()}
    again = decisions.union(decisions)  # redelivered events change nothing
    assert sorted(funnel.sequencer_results(t.rotation_log, again).collect()) == sorted(got.values())
