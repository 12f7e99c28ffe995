"""From raw documents to training sequences, in stages that are each written before the next.

Abusive documents go, lines that repeat earlier ones are cut, one document of each group of near
duplicates stays, documents with passages of evaluation items go, and the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windcast.llm.contamination import drop_contaminated
from windcast.llm.lines import drop_repeated_lines
from windcast.llm.near_duplicates import group_near_duplicates, keep_one_of_each
from windcast.llm.packing import pack_documents, piece_digests
from windcast.llm.queries import read, toxicity_model
from windcast.llm.toxicity import score_toxicity
from windcast.session import work_dir


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are rather not abusive, by a model of the labelled documents."""
    return score_toxicity(docs, toxicity_model(spark, data_dir)).where("toxicity < 0.5").select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without repeated lines; those of which no line is left go."""
    cut = drop_repeated_lines(docs).where("n_removed = 0 or text rlike '[^ \\\\t-\\\\r]'")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def merge_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs, group_near_duplicates(docs))


def reject_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of evaluation items."""
    return drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents laid into training sequences."""
    return piece_digests(pack_documents(docs))


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", merge_near_duplicates),
    ("decontamination", reject_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed documents of a folder; each stage's result is kept below the shared checkpoint folder."""
    folder = work_dir(spark, "corpus")
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
