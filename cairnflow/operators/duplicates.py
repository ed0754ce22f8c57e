"""Fold people who were entered more than once into one record, and move what points at them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnflow.functions.groups import connected
from cairnflow.functions.text import norm_email
from cairnflow.operators.tasks import PERSON_OBJECTS

# An address that more people hold is a shared desk and says nothing about who they are.
SHARED_DESK = 20


def addresses(people: DataFrame) -> DataFrame:
    """(record_id, address): every distinct normalised address of each person."""
    every = F.array_append(F.coalesce("emails", F.array().cast("array<string>")), F.col("email"))
    return (people.select("record_id", F.explode(every).alias("_raw")).select("record_id", norm_email("_raw").alias("address"))
            .where(F.col("address").isNotNull()).distinct())


def merge_duplicates(people: DataFrame, shared_desk: int = SHARED_DESK) -> DataFrame:
    """Per person: the record that survives, how many people it stands for, and whether it is barred.

    People who share an address are the same person, also through others. The oldest record
    of a group survives; one without a creation time only if none has any.
    """
    held = addresses(people)
    hubs = held.groupBy("address").agg(F.min("record_id").alias("b"), F.count(F.lit(1)).alias("_n")).where((F.col("_n") > 1) & (F.col("_n") <= shared_desk))
    groups = connected(held.join(hubs, "address").select(F.col("record_id").alias("a"), "b"))
    barred = F.coalesce(F.col("suppression") == "Unsubscribed", F.lit(False)) | F.coalesce("do_not_migrate", F.lit(False))
    placed = (people.select("record_id", "created_at", barred.alias("_barred")).join(groups, F.col("record_id") == F.col("node"), "left")
              .withColumn("root", F.coalesce("root", "record_id")))
    oldest = F.struct(F.col("created_at").isNull(), "created_at", "record_id")
    facts = placed.groupBy("root").agg(F.min_by("record_id", oldest).alias("survivor_id"), F.count(F.lit(1)).alias("members"), F.max("_barred").alias("barred"))
    return placed.select("record_id", "root").join(facts, "root").select("record_id", "survivor_id", "members", "barred")


def merged_people(people: DataFrame, merged: DataFrame) -> DataFrame:
    """The surviving people with all addresses of their group; a bar on anyone in it stays."""
    own = people.join(merged, "record_id")
    found = (addresses(people).join(merged, "record_id").groupBy("survivor_id").agg(F.sort_array(F.collect_set("address")).alias("_addresses")))
    left = own.groupBy("survivor_id").agg(F.max(F.coalesce(F.col("suppression") == "Unsubscribed", F.lit(False))).alias("_unsubscribed"),
                                          F.max("do_not_migrate").alias("_stays"))
    rows = own.where(F.col("record_id") == F.col("survivor_id")).join(left, "survivor_id").join(found, "survivor_id", "left")
    stored = F.coalesce("emails", F.array().cast("array<string>"))
    known = F.transform(F.array_append(stored, F.col("email")), norm_email)
    new = {"emails": F.concat(stored, F.filter(F.coalesce("_addresses", F.array().cast("array<string>")), lambda a: ~F.coalesce(F.array_contains(known, a), F.lit(False)))),
           "suppression": F.when(F.col("_unsubscribed"), "Unsubscribed").otherwise(F.col("suppression")), "do_not_migrate": F.col("_stays")}
    return rows.select([new[c].alias(c) if c in new else F.col(c) for c in people.columns])


def repoint(table: DataFrame, column: str, merged: DataFrame) -> DataFrame:
    """``table`` with ``column`` pointing at survivors; references to nobody stay as they are."""
    moved = merged.where("record_id != survivor_id").select(F.col("record_id").alias("_old"), "survivor_id")
    return table.join(moved, F.col(column) == F.col("_old"), "left").select(
        [F.coalesce("survivor_id", column).alias(c) if c == column else F.col(c) for c in table.columns])


def repoint_tasks(tasks: DataFrame, merged: DataFrame) -> DataFrame:
    """``tasks`` with their links to people pointing at survivors, in the same order."""
    person = F.col("_link.object").isin(*PERSON_OBJECTS)
    links = tasks.select("task_id", F.posexplode("linked_records").alias("_place", "_link"))
    links = repoint(links.select("task_id", "_place", "_link", F.when(person, F.col("_link.record_id")).alias("_person")), "_person", merged)
    link = F.struct(F.col("_link.object").alias("object"), F.coalesce("_person", "_link.record_id").alias("record_id"))
    whole = links.groupBy("task_id").agg(F.sort_array(F.collect_list(F.struct("_place", link.alias("link")))).alias("_links"))
    renewed = F.coalesce(F.col("_links.link"), F.col("linked_records"))
    return tasks.join(whole, "task_id", "left").select([renewed.alias(c) if c == "linked_records" else F.col(c) for c in tasks.columns])
