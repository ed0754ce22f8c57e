"""The call outcome registry: merging, reporting, and options that the catalog lacks."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from cairnflow.jobs import operations
from cairnflow.operators import registry
from cairnflow.settings import AS_OF
from cairnflow.sources.tables import Tables

REGISTRY = "tag_name string, action_type string, action_params string, active boolean, notes string, created_at timestamp, updated_at timestamp"


def outcomes(spark, *rows):
    return spark.createDataFrame([(n, "log_only", p, a, "as before", AS_OF.replace(year=2024), AS_OF.replace(year=y)) for n, p, a, y in rows], REGISTRY)


def test_clashing_names_both_survive(spark):
    current = outcomes(spark, ("Call Later", None, True, 2024), ("call later", None, True, 2025), ("Old", None, True, 2024), ("Other", None, None, 2024))
    desired = spark.createDataFrame([("CALL LATER ", "set_path", '{"audience": "both", "prospect_path": "Lead"}'), ("New", "log_only", '{"audience": null}')],
                                    "tag_name string, action_type string, action_params string")
    got = {r.tag_name: (r.active, r.notes, r.created_at.year, r.updated_at.year) for r in registry.sync_registry(
        current, desired, spark.createDataFrame([("old",)], "tag_name string"), AS_OF).collect()}
    assert got == {"CALL LATER ": (True, "both outcome; moves path to Lead", 2024, 2026), "Call Later": (True, "as before", 2024, 2024),
                   "New": (True, None, 2026, 2026), "Old": (False, "retired", 2024, 2026), "Other": (None, "as before", 2024, 2024)}


def test_syncing_the_registry_with_itself_keeps_every_name(spark, sf001):
    names = lambda df: sorted(r.tag_name for r in df.collect())
    assert names(operations.sync_registry(spark, sf001)) == names(Tables(spark, sf001).outcome_registry)
