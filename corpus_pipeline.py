"""From raw documents to training ids: toxicity, boilerplate, near-copies, benchmark passages, subwords.

Each stage takes (spark, docs, data_dir) and returns what it keeps; its result is written as
Parquet and read again as the next stage's input. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageflow.llm.decontamination import cut_passages
from pageflow.llm.labels import drop_toxic
from pageflow.llm.line_dedup import drop_boilerplate
from pageflow.llm.near_dedup import drop_near_duplicates
from pageflow.llm.subwords import encode_and_decode
from pageflow.session import new_run_dir


def toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that score as toxic."""
    return drop_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts the boilerplate lines of each source out of its texts."""
    return drop_boilerplate(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-copies."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts benchmark passages out of the texts."""
    return cut_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def subwords(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encodes the texts as subword ids."""
    return encode_and_decode(docs)


STAGES = [
    ("toxicity", toxicity),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("subwords", subwords),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result stays in a fresh folder of the warehouse."""
    docs, root = spark.read.parquet(f"{data_dir}/documents.parquet"), new_run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{root}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
