"""Merging people against a plain union-find, and what happens to the rows that point at them."""

from __future__ import annotations

from collections import defaultdict

import pytest

from cairnflow.functions.groups import connected
from cairnflow.operators import duplicates
from cairnflow.sources.tables import Tables
from tests.people_rows import people_df


def merge_plainly(people, desk=20):
    holders, parent = defaultdict(set), {p.record_id: p.record_id for p in people}
    for p in people:
        for address in {(a or "").strip().lower() for a in [*(p.emails or ()), p.email]} - {""}:
            holders[address].add(p.record_id)

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for ids in holders.values():
        if len(ids) <= desk:
            first, *others = ids
            for other in others:
                parent[root(other)] = root(first)
    groups = defaultdict(list)
    for p in people:
        groups[root(p.record_id)].append(p)
    found = {}
    for members in groups.values():
        oldest = min(members, key=lambda p: (p.created_at is None, str(p.created_at), p.record_id)).record_id
        barred = any(p.suppression == "Unsubscribed" or bool(p.do_not_migrate) for p in members)
        found |= {p.record_id: (oldest, len(members), barred) for p in members}
    return found


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_survivors_match_a_plain_version(spark, data_root, folder):
    people = Tables(spark, f"{data_root}/{folder}").people
    got = {r.record_id: (r.survivor_id, r.members, r.barred) for r in duplicates.merge_duplicates(people).collect()}
    assert got == merge_plainly(people.collect())
    assert any(members > 1 for _, members, _ in got.values())


def test_long_chains_are_one_group(spark):
    rows = [(f"{(n * 37) % 300:03}", f"{((n + 1) * 37) % 300:03}") for n in range(299)] + [("x", "y"), ("z", "z")]
    got = {r.node: r.root for r in connected(spark.createDataFrame(rows, "a string, b string")).collect()}
    assert got == {f"{n:03}": "000" for n in range(300)} | {"x": "x", "y": "x"}


def test_rows_follow_the_survivor(spark):
    people = people_df(spark, [dict(record_id="a", email="One@x.org", emails=["One@x.org"]), dict(record_id="b", email=" one@X.org ", emails=["two@x.org"], suppression="Unsubscribed"),
                               dict(record_id="c", email=None, emails=["TWO@x.org"]), dict(record_id="d", email="", emails=None)])
    merged = duplicates.merge_duplicates(people)
    kept = {r.record_id: r for r in duplicates.merged_people(people, merged).collect()}
    assert kept.keys() == {"a", "d"} and kept["a"].suppression == "Unsubscribed" and kept["a"].emails == ["One@x.org", "two@x.org"]
    notes = spark.createDataFrame([("1", "b"), ("2", "gone"), ("3", None), ("4", "a")], "note_id string, record_id string")
    assert {r.note_id: r.record_id for r in duplicates.repoint(notes, "record_id", merged).collect()} == {"1": "a", "2": "gone", "3": None, "4": "a"}
    links = [("t", [("deals", "b"), ("people", "c"), ("people", "gone")]), ("u", []), ("v", None)]
    tasks = spark.createDataFrame(links, "task_id string, linked_records array<struct<object:string,record_id:string>>")
    got = {r.task_id: r.linked_records and [tuple(x) for x in r.linked_records] for r in duplicates.repoint_tasks(tasks, merged).collect()}
    assert got == {"t": [("deals", "b"), ("people", "a"), ("people", "gone")], "u": [], "v": None}
