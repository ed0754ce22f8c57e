from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from cairnflow.operators import events, state
from cairnflow.sources.tables import Tables
from cairnflow.sources.webhooks import ingest_webhooks


def _load(spark, d):
    t = Tables(spark, d)
    envs = [r.asDict() for r in t.webhook_envelopes.collect()]
    people = [r.asDict() for r in t.people.collect()]
    return t, envs, people


def _env(spark, rows):
    return spark.createDataFrame(rows, "event_id bigint, received_at timestamp, route string, content_type string, query_form string, body string")


def _people(spark, rows):
    from cairnflow.schemas import PEOPLE
    full = []
    for r in rows:
        d = {f.name: None for f in PEOPLE.fields}
        d.update(r)
        full.append(tuple(d[f.name] for f in PEOPLE.fields))
    return spark.createDataFrame(full, PEOPLE)


def test_identity_cases(spark):
    import datetime as dt
    ts = dt.datetime(2025, 8, 1, 12)
    people = _people(spark, [dict(record_id="p-1", email="a@x.test", emails=["a@x.test"], created_at=ts),
                             dict(record_id="p-2", email="b@x.test", emails=["B@x.test "], created_at=ts)])
    bodies = ["seriesid=15&contact%5Btags%5D=x&contact%5Bfields%5D%5Bcrm_record_id%5D=person%3Ap-1",
              "seriesid=15&contact%5Btags%5D=x&contact%5Bfields%5D%5Bcrm_record_id%5D=person%3Ap-9&contact%5Bemail%5D=b%40x.test",
              "seriesid=15&contact%5Btags%5D=x&email=+B%40X.TEST",
              "seriesid=15&contact%5Btags%5D=x&contact%5Bfields%5D%5Bcrm_record_id%5D=p-9",
              "seriesid=15&contact%5Btags%5D=x&contact%5Bemail%5D=nobody%40x.test"]
    env = _env(spark, [(i, ts, "tag", None, None, b) for i, b in enumerate(bodies)])
    got = {r.event_id: (r.record_id, r.matched_by)
           for r in events.tag_identity(ingest_webhooks(env), people).collect()}
    assert got == {0: ("p-1", "record_id"), 1: ("p-2", "email_fallback_stale_id"), 2: ("p-2", "email"),
                   3: (None, "no_email"), 4: (None, "no_match")}


def test_tag_gates(spark):
    import datetime as dt
    ts = dt.datetime(2025, 8, 1, 12)
    people = _people(spark, [dict(record_id="p-1", email="a@x.test", created_at=ts)])
    bodies = ["seriesid=16&contact%5Bemail%5D=a%40x.test",
              "seriesid=15&contact%5Bemail%5D=a%40x.test",
              "seriesid=15&contact%5Btags%5D=&contact%5Bemail%5D=a%40x.test",
              "seriesid=+15+&contact%5Btags%5D=VIP%2C+MARKETING+CONTACT&contact%5Bemail%5D=a%40x.test",
              "seriesid=15&contact%5Btags%5D%5B0%5D=Marketing+Contact%2C+x&contact%5Bemail%5D=a%40x.test",
              "seriesid=15&contact%5Btags%5D%5B1%5D=marketing+contact&contact%5Bemail%5D=a%40x.test"]
    env = _env(spark, [(i, ts, "tag", None, None, b) for i, b in enumerate(bodies)])
    rows = {r.event_id: r for r in events.tag_sync(ingest_webhooks(env), people).collect()}
    assert [rows[i].action for i in range(6)] == ["unexpected_seriesid", "no_tags_field", "removed", "added",
                                                   "removed", "added"]
    assert rows[0].detail == "seriesid=16"
    assert rows[3].prospect_path == "In Outreach" and rows[3].marketing_flag is True
    assert rows[2].prospect_path == "Cold/Retry Pending" and rows[2].marketing_flag is False
    assert str(rows[3].path_date) == "2025-08-01"


def test_contact_state_hand_case(spark):
    import datetime as dt
    people = _people(spark, [dict(record_id="p-1", prospect_path="In Outreach", touch_count=None,
                                  form_filled=["Newsletter"], created_at=dt.datetime(2025, 1, 1))])
    seq = [("EMAIL_SENT", 1), ("EMAIL_SENT", 2), ("EMAIL_REPLIED", 3), ("SEQUENCE_COMPLETED", 4), ("EMAIL_BOUNCED", 5)]
    body = '{{"event_type":"{}","lead":{{"custom_fields":{{"crm_record_id":"p-1"}}}}}}'
    env = _env(spark, [(i, dt.datetime(2025, 9, d, 10), "sequencer", "application/json", None, body.format(e))
                       for e, d in seq for i in [d]])
    registry = spark.createDataFrame([], "tag_name string, action_type string, action_params string, active boolean, notes string, created_at timestamp, updated_at timestamp")
    patches = state.contact_patches(ingest_webhooks(env), registry, people)
    row = state.contact_state(people, patches).collect()[0]
    assert row.touch_count == 2
    assert row.prospect_path == "Cold/Retry Pending"
    assert row.active_cold_outreach_contact is False and row.do_not_migrate is True
    assert row.exclude_reason == "sequencer hard bounce"
    assert str(row.last_path_change_date) == "2025-09-05"
    assert row.form_filled == ["Newsletter"]
    # the fold does not depend on how patches are split or ordered
    shuffled = state.contact_state(people, patches.repartition(3).orderBy(F.rand(7)))
    assert shuffled.collect()[0] == row


def test_call_outcomes(spark, sf001):
    import datetime as dt
    t = Tables(spark, sf001)
    pid = t.people.first().record_id
    ts = dt.datetime(2025, 10, 1, 9)
    calls = [("booked demo", "n1", True), ("No Answer", "  ", None), ("Follow-up later", "x", True),
             ("Gatekeeper", "x", True), ("Booked Demo", None, False)]
    rows = []
    for i, (o, note, complete) in enumerate(calls):
        import json
        rows.append((i, ts, "call", "application/json", None,
                     json.dumps({"task_id": f"t{i}", "record_id": pid if i < 4 else "nobody",
                                 "outcome": o, "note": note, **({} if complete is None else {"complete": complete})})))
    got = {r.event_id: r for r in events.apply_call_outcomes(ingest_webhooks(_env(spark, rows)),
                                                            t.outcome_registry, t.people).collect()}
    assert got[0].status == "applied" and got[0].prospect_path == "Opportunity" and got[0].call_outcome == "Booked Demo"
    assert got[0].note_title == "Call outcome: booked demo" and got[0].complete_task is True
    assert got[1].status == "applied" and got[1].prospect_path is None and got[1].path_date is None
    assert got[1].note_title is None and got[1].complete_task is True
    assert got[2].status == "unknown_outcome" and got[2].complete_task is None
    assert got[3].status == "inactive_outcome"
    assert got[4].status == "unknown_person"


def test_decoding_of_odd_bodies(spark):
    # Invented bodies: damaged escapes, repeated keys and text after a JSON object.
    bodies = {
        "k=50%+10&a=b+c": ("form", {"k": "50%+10", "a": "b c"}),
        "k=%FF&ok=%C3%A9": ("form", {"k": "%FF", "ok": "é"}),
        "k=%EF%BF%BD+x": ("form", {"k": "� x"}),
        "a=1&b=2&a=3&=4&a=&c": ("form", {"a": "", "b": "2", "c": ""}),
        '{"a":1} trailing': ("invalid", None),
        '{"a":1}]': ("invalid", None),
        '{"a":1}}': ("invalid", None),
        '{"a":1},{"b":2}': ("invalid", None),
        '{"a":1,"a":2}': ("json", None),
        ' {"a":{"b":[1]}} ': ("json", None),
        "{}": ("json", None),
        " ": ("empty", None),
    }
    rows = [(i, dt.datetime(2025, 1, 1), "form", body, "x=1&x=2") for i, body in enumerate(bodies)]
    landed = spark.createDataFrame(rows, "event_id bigint, received_at timestamp, route string, body string, query_form string")
    got = sorted(ingest_webhooks(landed).collect(), key=lambda r: r.event_id)
    assert [(r.format, r.fields) for r in got] == list(bodies.values())
    assert all(r.query_fields == {"x": "2"} for r in got)
    assert [r.json_body for r in got] == [b if f == "json" else None for b, (f, _) in bodies.items()]
