"""Compare a Spark result with DuckDB SQL run over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLE_NAMES = [
    "people", "companies", "campaigns", "deals", "list_entries", "tasks", "contact_notes",
    "activity_log", "webhook_envelopes", "webhook_log", "rotation_log", "outcome_registry",
    "channel_contacts", "emails", "option_catalog", "crm_pages",
]


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(f"{v:.11g}")
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.11g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(_norm(r[c]) if not hasattr(r[c], "asDict") else _norm(tuple(r[c])) for c in df.columns) for r in rows]


def assert_same(df, tables_dir: str, sql: str, ignore: tuple[str, ...] = ()) -> int:
    cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(tables_dir, sql)
    assert cols == d_cols, (cols, d_cols)
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    s = sorted((tuple(r[i] for i in keep) for r in s_rows), key=_key)
    d = sorted((tuple(_norm(r[i]) for i in keep) for r in d_rows), key=_key)
    assert len(s) == len(d), (len(s), len(d))
    for a, b in zip(s, d):
        assert a == b, (a, b)
    return len(s)
