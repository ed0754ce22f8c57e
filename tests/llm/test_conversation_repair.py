"""Conversation repair against an exhaustive search and hand-made conversations. All messages are made up."""

from __future__ import annotations

import itertools
import random
import re

from cairnflow.llm.conversation_repair import conversation_edits, plan_edits, repair_digests, repaired_turns

SCHEMA = "conv_id int, turn int, role string, text string"


def cheapest_plainly(messages: str) -> tuple[int, str]:
    """Try every edit of every message and up to two insertions anywhere."""
    rows = [messages[i:i + 2] for i in range(0, len(messages), 2)]
    found = []
    for edits in itertools.product("DKua", repeat=len(rows)):
        parts, cost = [], 0
        for (role, fault), edit in zip(rows, edits):
            parts.append(("D", "") if edit == "D" else ("K", role) if edit == "K" else ("R", edit))
            cost += {"D": 2, "K": 0}.get(edit, 1) + (5 if edit != "D" and fault == "~" else 0)
        if any(fault == "x" and edit != "D" for (_, fault), edit in zip(rows, edits)):
            continue
        for n in range(3):
            for places in itertools.combinations_with_replacement(range(len(parts) + 1), n):
                for new in itertools.product("ua", repeat=n):
                    line = list(parts)
                    for place, role in sorted(zip(places, new), key=lambda p: -p[0]):
                        line.insert(place, ("I", role))
                    if re.fullmatch("(s?(ua)+)?", "".join(r for _, r in line)):
                        found.append((cost + 5 * n, "".join(e for e, _ in line)))
    return min(found)


def test_edits_are_the_cheapest():
    rng = random.Random(5)
    for _ in range(250):
        messages = "".join(rng.choice("suua-") + rng.choice("===~x") for _ in range(rng.randrange(5)))
        assert plan_edits(messages) == cheapest_plainly(messages), messages


def test_long_conversations_take_time_in_proportion():
    rng = random.Random(6)
    messages = "".join(("ua"[i % 2] if rng.random() < .9 else rng.choice("sua-")) + rng.choice("======~x") for i in range(30_000))
    cost, audit = plan_edits(messages)
    assert len(audit.replace("I", "")) == 30_000 and 0 < cost < 60_000


def test_faults_and_repairs(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 3, "user", "Hi!"), (1, 4, "assistant", "Hello. "),
            (2, 0, "user", "One."), (2, 1, "user", "Two."), (2, 2, "user", "and thr"), (2, 3, "user", " \n"),
            (3, None, None, None), (None, 5, "user", "Lost."), (None, 6, "tool", "Found.")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", audit string")
    got = {r.conv_id: tuple(r)[1:] for r in conversation_edits(turns).collect()}
    assert got == {1: (1, 0, 1, 0, 1, 2, "KKDK"), 2: (0, 1, 0, 1, 3, 5, "KRDD"), 3: (0, 1, 0, 0, 0, 2, "D"), None: (0, 0, 0, 0, 1, 1, "KR")}
    fixed = [tuple(r) for r in repaired_turns(turns, conversation_edits(turns)).collect()]
    assert sorted(fixed, key=str) == sorted([
        (1, 1, "system", "Be kind."), (1, 2, "user", "Hi!"), (1, 3, "assistant", "Hello. "), (2, 1, "user", "One."),
        (2, 2, "assistant", "Two."), (None, 1, "user", "Lost."), (None, 2, "assistant", "Found.")], key=str)
    assert {r.conv_id for r in repair_digests(turns).collect()} == {1, 2, 3, None}


def test_no_conversations(spark):
    assert repair_digests(spark.createDataFrame([], SCHEMA)).count() == 0
