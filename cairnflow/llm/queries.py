"""One query per operator over a whole table, with production parameters."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cairnflow.llm.byte_bpe import digest_tokens
from cairnflow.llm.decontamination import document_leaks
from cairnflow.llm.divergence import document_quality
from cairnflow.llm.html_article import page_articles
from cairnflow.llm.jaccard_join import document_groups
from cairnflow.llm.maxent_lm import document_scores
from cairnflow.llm.pseudonyms import pseudonymise_text
from cairnflow.llm.quality_classifier import document_quality_scores
from cairnflow.llm.secret_scan import digest_secrets
from cairnflow.llm.source_divergence import source_divergence
from cairnflow.llm.toxicity import document_toxicity
from cairnflow.llm.url_filter import page_verdicts


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal numbers, dates and mailboxes replaced."""
    return pseudonymise_text(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts and the keep-or-drop verdict of every document."""
    return document_quality(_table(spark, tables_dir, "documents"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    return digest_tokens(_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule and verdict for the URL of every page.

    The table ``blocked_urls`` (a column ``url``) lists blocked pages. Where the
    folder has none, the pages of advertising, spam, gambling and adult sites are blocked.
    """
    try:
        listed = _table(spark, tables_dir, "blocked_urls")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        listed = None
    return page_verdicts(_table(spark, tables_dir, "pages"), listed)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text."""
    return document_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def secret_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets found in every document."""
    return digest_secrets(_table(spark, tables_dir, "documents"))


def articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_articles(_table(spark, tables_dir, "pages"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    return document_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of similar documents that every document belongs to."""
    return document_groups(_table(spark, tables_dir, "documents"))


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log probability of every document under a model of the others."""
    return document_scores(_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is good text."""
    return document_quality_scores(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the words of each source are from those of the other sources, and which words set it apart."""
    return source_divergence(_table(spark, tables_dir, "documents"))
