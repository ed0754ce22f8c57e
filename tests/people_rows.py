"""Build small people tables for tests from a few fields per person."""

from __future__ import annotations

import datetime as dt

from cairnflow.schemas import PEOPLE


def people_df(spark, rows):
    full = []
    for i, r in enumerate(rows):
        d = {f.name: None for f in PEOPLE.fields}
        d["created_at"] = dt.datetime(2025, 1, 1) + dt.timedelta(days=i)
        d.update(r)
        full.append(tuple(d[f.name] for f in PEOPLE.fields))
    return spark.createDataFrame(full, PEOPLE)


def empty_log(spark):
    return spark.createDataFrame([], "record_id string, channel string, action string, run_date date, created_at timestamp")
