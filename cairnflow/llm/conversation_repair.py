"""Repair chat transcripts: find each conversation's faults and the cheapest edits that make its roles alternate.

A sound conversation is empty, or an optional system message followed by user and
assistant messages in turn, ending with the assistant. Each message is kept (K), given
the other role (R), or deleted (D), and empty messages may be inserted (I). The edits of
one conversation are found by a depth-first branch-and-bound search over the roles and
faults of its messages, a few bytes each. Texts never enter the search: they stream past
the finished edits in a second sorted pass, so a long conversation needs little memory.

Defined results: a NULL role or text counts as one space, so a message without a role is
never kept as it is; NULL turns come first and close no gap; messages of one turn go by role,
then text; a repeated message is a duplicate; NULL ids form one conversation.
Columns other than the four that are read are ignored, whatever their names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

KEEP_TRUNCATED, RELABEL, DELETE, INSERT = 5, 1, 2, 5

# What the search remembers of a message: sound, to be deleted, or cut short.
SOUND, UNUSABLE, TRUNCATED = "=", "x", "~"
WHITE = " \t\n\v\f\r"

# States of a conversation: nothing yet, after the system message, after a user's, after an assistant's.
EMPTY, SYSTEM, ASKED, ANSWERED = range(4)
EXPECTED = "uuau"
AFTER_EXPECTED = (ASKED, ASKED, ANSWERED, ASKED)
COMPLETE = (EMPTY, ANSWERED)
FULL_ROLE = {"u": "user", "a": "assistant"}

EDITS_SCHEMA = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
                "audit string")
BATCH_ROWS = 2_000


def choices(messages: str, i: int, state: int) -> list[tuple[str, int, int, int]]:
    """(edit, cost, next message, next state) for message ``i``, by edit in ASCII order.

    ``messages`` holds two characters a message: its role's initial and its fault.
    """
    found = [("I", INSERT, i, AFTER_EXPECTED[state])]
    if 2 * i == len(messages):
        return found
    role, fault = messages[2 * i:2 * i + 2]
    found.insert(0, ("D", DELETE, i + 1, state))
    if fault != UNUSABLE:
        extra = KEEP_TRUNCATED if fault == TRUNCATED else 0
        if role == EXPECTED[state]:
            found.append(("K", extra, i + 1, AFTER_EXPECTED[state]))
        else:
            if role == "s" and state == EMPTY:
                found.append(("K", extra, i + 1, SYSTEM))
            found.append(("R", RELABEL + extra, i + 1, AFTER_EXPECTED[state]))
    return found


def suffix_bounds(messages: str) -> list[int]:
    """For each message and state, a cost that no repair of the rest can go below.

    It lets a conversation end in any state, so it is short by at most two insertions.
    """
    n = len(messages) // 2
    bounds = [0] * (4 * n + 4)
    for i in range(n - 1, -1, -1):
        level = [min(cost + bounds[4 * j + after] for edit, cost, j, after in choices(messages, i, state) if edit != "I")
                 for state in range(4)]
        level[ASKED], level[ANSWERED] = min(level[ASKED], level[ANSWERED] + INSERT), min(level[ANSWERED], level[ASKED] + INSERT)
        for state in (EMPTY, SYSTEM):
            level[state] = min(level[state], level[ASKED] + INSERT)
        bounds[4 * i:4 * i + 4] = level
    return bounds


@lru_cache(100_000)
def _short_plan(messages: str) -> tuple[int, str]:
    return search_edits(messages)


def plan_edits(messages: str) -> tuple[int, str]:
    """(cost, edits) of the cheapest repair, of equal ones the least in ASCII order."""
    return _short_plan(messages) if len(messages) <= 64 else search_edits(messages)


def search_edits(messages: str) -> tuple[int, str]:
    """Depth-first branch and bound over an explicit stack.

    Edits are tried in ASCII order, so of two equally dear prefixes that reach the same
    message and state, the one found first is the better one. ``reached`` holds the least cost of
    each such node and ends every prefix that does not improve on it. A prefix also ends
    where its cost and the bound of the rest cannot beat the best repair so far. When the stack is
    empty, that repair is proved the cheapest.
    """
    n = len(messages) // 2
    bounds = suffix_bounds(messages)
    limit = bounds[EMPTY] + 2 * INSERT + 1  # following the bounds and closing the end costs less than this
    reached = [limit] * (4 * n + 4)
    stack, path, best = [(0, EMPTY, 0, 0, "")], [], ""
    while stack:
        i, state, cost, depth, edit = stack.pop()
        if cost + bounds[4 * i + state] >= limit or cost >= reached[4 * i + state]:
            continue
        reached[4 * i + state] = cost
        del path[depth:]
        path.append(edit)
        if i == n and state in COMPLETE:
            limit, best = cost, "".join(path)
            continue
        stack.extend((j, after, cost + more, depth + 1, edit) for edit, more, j, after in reversed(choices(messages, i, state)))
    return limit, best


def _ordered(rows: DataFrame, *first: str) -> DataFrame:
    """Each conversation's messages in one task, in order; ``first`` are sort keys ahead of the turn."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.col("turn").asc_nulls_first(), "role", "text")


def _messages(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", "turn", *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, BATCH_ROWS).columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows packed into batches of about ``BATCH_ROWS`` rows or 4 MB of text."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1] or "")
        if len(held) == BATCH_ROWS or size > 4 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _map_rows(rows: DataFrame, work, schema: StructType) -> DataFrame:
    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        yield from _batches(work(_rows(batches)), to_arrow_schema(schema))
    return rows.mapInArrow(run, schema)


def _with_id(turns: DataFrame, columns: str) -> StructType:
    return StructType([turns.schema["conv_id"], *StructType.fromDDL(columns).fields])


def inspect_messages(rows: Iterator[tuple]) -> tuple:
    """The fault counts and cheapest edits of one conversation's ordered (turn, initial, last character, identity)."""
    counts, seen, messages = dict.fromkeys((UNUSABLE, "blank", TRUNCATED), 0), set(), []
    illegal, before, turns, least, latest = 0, None, 0, None, None
    for turn, initial, last, identity in rows:
        if turn is not None and turn != latest:
            turns, least, latest = turns + 1, turn if least is None else least, turn
        fault = SOUND
        if not last:
            fault = UNUSABLE
            counts["blank"] += 1
        elif identity in seen:
            fault = UNUSABLE
            counts[UNUSABLE] += 1
        elif last not in ".!?":
            fault = TRUNCATED
            counts[TRUNCATED] += 1
        seen.add(identity)
        illegal += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
        messages.append((initial if initial in ("s", "u", "a") else "-") + fault)
    gaps = latest - least + 1 - turns if turns else 0
    cost, audit = plan_edits("".join(messages))
    return gaps, counts["blank"], counts[UNUSABLE], counts[TRUNCATED], illegal, cost, audit


def conversation_edits(turns: DataFrame) -> DataFrame:
    """Per conversation of ``turns`` (conv_id, turn, role, text): its faults and its cheapest repair.

    gaps counts turn numbers that are missing between the first and the last; blank, duplicate and
    truncated count messages by their first fault; illegal counts neighbours whose roles may
    not follow each other; audit holds one letter per edit, in order.
    """
    ordered = _ordered(_messages(turns)).select(
        "conv_id", "turn", F.substring("role", 1, 1).alias("initial"),
        F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1)).alias("last"),
        F.unhex(F.md5(F.concat_ws("\0", "role", "text"))).alias("identity"))

    def work(rows):
        for conv_id, own in groupby(rows, key=lambda r: r[0]):
            yield conv_id, *inspect_messages(r[1:] for r in own)
    return _map_rows(ordered, work, _with_id(turns, EDITS_SCHEMA))


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The messages that remain or are inserted: conv_id, position from 1, role, text.

    Each conversation's rows lie together in one partition, in order. ``edits`` comes
    from ``conversation_edits`` of the same ``turns``. It is sorted in ahead of the messages it
    belongs to, so no message carries a copy of it.
    """
    plan = edits.select("conv_id", F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), F.lit("").alias("role"),
                        F.col("audit").alias("text"), F.lit(True).alias("is_plan"))
    rows = _ordered(_messages(turns).withColumn("is_plan", F.lit(False)).unionByName(plan), F.desc("is_plan"))

    def repaired(own):
        audit, state = iter(next(own)[1]), EMPTY
        for edit in audit:
            role, text = ("", "") if edit == "I" else next(own)[:2]
            if edit == "D":
                continue
            if edit == "K" and role.startswith("s"):
                state = SYSTEM
            else:
                role = role if edit == "K" else FULL_ROLE[EXPECTED[state]]
                state = AFTER_EXPECTED[state]
            yield role, text

    def work(found):
        for conv_id, own in groupby(found, key=lambda r: r[0]):
            for position, message in enumerate(repaired(r[1:] for r in own), start=1):
                yield conv_id, position, *message
    return _map_rows(rows.select("conv_id", "role", "text"), work, _with_id(turns, "position bigint, role string, text string"))


def repair_digests(turns: DataFrame) -> DataFrame:
    """``conversation_edits`` and ``repaired_sha256``, the digest of the repaired ``role:text`` lines."""
    edits = conversation_edits(turns)

    def work(rows):
        for conv_id, own in groupby(rows, key=lambda r: r[0]):
            digest = hashlib.sha256()
            for _, position, role, text in own:
                digest.update(f"{'' if position == 1 else chr(10)}{role}:{text}".encode())
            yield conv_id, digest.hexdigest()
    digests = _map_rows(repaired_turns(turns, edits), work, _with_id(turns, "repaired_sha256 string"))
    digests = digests.withColumnRenamed("conv_id", "_conv_id")
    return (edits.join(digests, F.col("conv_id").eqNullSafe(F.col("_conv_id")), "left").drop("_conv_id")
            .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest()))))
