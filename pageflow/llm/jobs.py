"""The operators applied to the tables of a data folder: each job takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageflow.llm import decontamination, fingerprints, labels, licenses, line_dedup, near_dedup, quality_rules, secrets, subwords
from pageflow.llm import token_counts as counts


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-copies among all documents, and the one to keep of each."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is."""
    return labels.toxicity_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good every document is."""
    return labels.quality_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of them."""
    found = decontamination.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.drop("items", "hit")


def line_dedup_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the boilerplate lines of their source."""
    return line_dedup.drop_boilerplate(_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in all documents, by kind and place."""
    return secrets.find_secrets(_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens every document has, and which exceed the context."""
    return counts.token_counts(_table(spark, data_dir, "documents"))


def subword_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subword ids of all documents, and the texts they decode to."""
    return subwords.encode_and_decode(_table(spark, data_dir, "documents"))


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited text and with the next document."""
    return fingerprints.compare_with_edits(_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licenses.find_licenses(_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the quality rules count in every document, and whether it passes them."""
    docs = _table(spark, data_dir, "documents")
    return quality_rules.apply_rules(docs, quality_rules.rule_order(docs)).drop("rejected_by")
