"""What a label says of documents, learnt by a factorization machine: toxicity and quality.

One row in five, told by a checksum of its id, is never learnt from, so that accuracy can be
measured on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.llm import factorization

#: A document is toxic from this score on.
TOXIC_FROM = 0.5
#: A document is good from this score on; low, so that few good documents are lost.
GOOD_FROM = 0.3


def held_out():
    """True for the ids that no model learns from; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


def _learn(docs: DataFrame, labels: DataFrame, label: str, structure: bool) -> dict:
    """Learns from a bounded number of labelled rows; only their texts are looked up."""
    usable = labels.filter(~held_out() & F.col(label).isNotNull()).select(
        F.col("doc_id").alias("_id"), F.col(label).alias("label")
    )
    sample = usable.orderBy(F.xxhash64("_id"), "label").limit(factorization.SAMPLE_ROWS)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_id"))
    return factorization.train(texts, structure)


def _scores(docs: DataFrame, labels: DataFrame, label: str, structure: bool, threshold: float) -> DataFrame:
    scored = factorization.score(docs, _learn(docs, labels, label, structure))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1, higher: likelier toxic), predicted.

    Learns ``labels.toxic`` from words and pairs of words. Null and empty texts score as texts
    without any known word; repeated rows score alike; other columns are ignored.
    """
    return _scores(docs, labels, "toxic", False, TOXIC_FROM)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1, higher: likelier good), predicted.

    Learns ``labels.quality`` from words, the text's structure and pairs of these. Odd rows are
    treated as in ``toxicity_scores``.
    """
    return _scores(docs, labels, "quality", True, GOOD_FROM)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that score as toxic; the others keep all their columns.

    Null and empty texts score as texts without any known word. Repeated rows stay or go together.
    """
    return factorization.keep_below(docs, _learn(docs, labels, "toxic", False), TOXIC_FROM)
