"""Clean a corpus for training, stage by stage.

Toxic documents go, one document of each group of similar ones stays, documents
that hold benchmark text go, secrets are masked, and what is left is encoded to token ids.
Each stage is written as Parquet and read again before the next.

NULL and empty texts are clean and have no copies, so they stay and end as documents without
tokens. Of equal or similar documents the one with the smallest id stays, of rows with one id any
single one. Columns beyond those of documents pass through all stages but the last, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairnflow.llm.byte_bpe import encode_text
from cairnflow.llm.decontamination import find_leaks
from cairnflow.llm.jaccard_join import keep_one
from cairnflow.llm.secret_scan import redact_secrets
from cairnflow.llm.toxicity import fit_toxicity, score_toxicity
from cairnflow.session import written


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def _packed(docs: DataFrame) -> DataFrame:
    """The text beside one column that holds all others, so that none of them clashes with an operator's own."""
    return docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("_doc"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less likely toxic than not."""
    model = fit_toxicity(docs, _table(spark, sf_dir, "labels"), F.lit(True))
    return score_toxicity(_packed(docs), model).where("toxicity < 0.5").select("_doc.*", "text").select(docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose word shingles overlap by 80 percent."""
    return keep_one(docs).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of any benchmark item."""
    name = F.xxhash64("doc_id", "text")
    leaks = find_leaks(docs.select(name.alias("_name"), "text"), _table(spark, sf_dir, "benchmark"))
    leaks = written(leaks.where("n_hit > 0").select("_name").distinct(), "leaking-documents")
    return docs.withColumn("_name", name).join(leaks, "_name", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their text masked."""
    masked = redact_secrets(_packed(docs)).select("_doc.*", "text")
    return masked.withColumn("n_chars", F.char_length("text").cast(T.LongType())).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, as packed little-endian 32-bit integers that ``decode_ids`` turns back into text."""
    return encode_text(docs.select("doc_id", "source", "lang", "text")).select(
        "doc_id", "source", "lang", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", drop_similar),
    ("benchmark leaks", drop_leaks),
    ("secrets", mask_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``sf_dir``."""
    docs = _table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
