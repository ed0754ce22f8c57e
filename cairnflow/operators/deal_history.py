"""When each deal entered and left each stage, from the record pages fetched day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairnflow.functions.sequences import with_previous


def parsed_pages(pages: DataFrame) -> DataFrame:
    """``pages`` with ``records``: the list under ``data`` of a JSON object, NULL where the body has none."""
    return pages.withColumn("records", F.try_variant_get(F.try_parse_json("body"), "$.data", "array<variant>"))


def deal_stage_history(pages: DataFrame) -> DataFrame:
    """One row per unbroken run of a deal's copies with the same stage; NULL is a stage of its own.

    ``pages`` are parsed pages of deals. A copy that repeats the stage before it changes nothing,
    so only the changes, few per deal, are numbered.
    """
    copies = pages.select("fetched_at", "page_id", F.posexplode("records").alias("place", "record"))
    first = "$.values.stage[0]"
    stage = F.coalesce(*[F.try_variant_get("record", f"{first}.{kind}.title", "string") for kind in ("status", "option")])
    copies = (copies.select(F.try_variant_get("record", "$.id.record_id", "string").alias("deal_id"), stage.alias("stage"),
                            "fetched_at", "page_id", "place", F.to_date("fetched_at").alias("_day"))
              .where(F.col("deal_id") != "").checkpoint())  # parsed once, read twice
    order = ["fetched_at", "page_id", "place"]
    looked = with_previous(copies, "deal_id", "_day", order, "stage", "_last")
    changes = looked.where(F.col("_last").isNull() | ~F.col("_last.stage").eqNullSafe(F.col("stage")))
    by_deal = Window.partitionBy("deal_id").orderBy(*order)
    return changes.select("deal_id", F.row_number().over(by_deal).cast("bigint").alias("period"), "stage",
                          F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(by_deal).alias("valid_to"))


DEAL_STAGE_HISTORY_SQL = """
WITH p AS (SELECT page_id, fetched_at, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM crm_pages WHERE object = 'deals'),
d AS (SELECT page_id, fetched_at, CAST(j -> '$.data' AS JSON[]) AS data FROM p
      WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.data') = 'ARRAY'),
c AS (SELECT page_id, fetched_at, unnest(data) AS r, generate_subscripts(data, 1) AS place FROM d),
s AS (SELECT r ->> '$.id.record_id' AS deal_id, page_id, fetched_at, place,
             coalesce(r ->> '$.values.stage[0].status.title', r ->> '$.values.stage[0].option.title') AS stage FROM c),
l AS (SELECT *, row_number() OVER w AS n, lag(stage) OVER w AS last FROM s WHERE deal_id <> ''
      WINDOW w AS (PARTITION BY deal_id ORDER BY fetched_at, page_id, place))
SELECT deal_id, row_number() OVER w AS period, stage, fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM l WHERE n = 1 OR last IS DISTINCT FROM stage WINDOW w AS (PARTITION BY deal_id ORDER BY n)
"""
