"""The corpus operators applied to the stored tables of a folder."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windcast.llm.alignment import align_documents
from windcast.llm.contamination import contamination_digests, find_contamination
from windcast.llm.language import fit_languages, identify_language
from windcast.llm.lines import drop_repeated_lines
from windcast.llm.near_duplicates import group_near_duplicates
from windcast.llm.packing import pack_documents, piece_digests
from windcast.llm.pages import extract_main_text
from windcast.llm.quality import judge_quality
from windcast.llm.repeats import remove_repeats, removal_digests
from windcast.llm.simhash import group_by_fingerprint
from windcast.llm.surrogates import replace_personal_data
from windcast.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity


# What Spark sends to a Python worker at once; its own bound is 10,000 rows, whatever their length.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 8 << 20


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table. Where the session doesn't bound the bytes of batches for Python workers, it does from now on."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents laid into sequences of 4,096 tokens."""
    return piece_digests(pack_documents(read(spark, data_dir, "documents")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that stand elsewhere too."""
    return removal_digests(remove_repeats(read(spark, data_dir, "documents")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document."""
    return group_near_duplicates(read(spark, data_dir, "documents"))


def fold(parts: int) -> Column:
    """Number of the part into which a document falls by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = read(spark, data_dir, "documents")
    model = fit_languages(docs.where(fold(4) != 2))
    return identify_language(docs, model).select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document and whether it passes the quality rules."""
    return judge_quality(read(spark, data_dir, "documents"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in evaluation items."""
    return contamination_digests(find_contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without lines that repeat an earlier one."""
    kept = drop_repeated_lines(read(spark, data_dir, "documents"))
    return kept.select("doc_id", F.col("n_lines").cast("long"), F.col("n_removed").cast("long"), F.sha2("text", 256).alias("kept_sha256"))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Toxicity learned from four fifths of the labelled documents."""
    labels = read(spark, data_dir, "labels").where(fold(5) != 0).select("doc_id", "toxic")
    return fit_toxicity(read(spark, data_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is abusive."""
    scored = score_toxicity(read(spark, data_dir, "documents").select("doc_id", "text"), toxicity_model(spark, data_dir))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with surrogates for personal data and secrets.

    The session's ``spark.windcast.surrogates.secret`` is the key. Without it one is drawn and forgotten, so
    that nobody can undo the surrogates, but those of another run differ.
    """
    key = spark.conf.get("spark.windcast.surrogates.secret", None) or secrets.token_hex(32)
    return replace_personal_data(read(spark, data_dir, "documents").select("doc_id", "text"), key)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    texts = extract_main_text(read(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_repeated")


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and the group that close fingerprints connect."""
    return group_by_fingerprint(read(spark, data_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two vocabularies cut each document, and how usual its links between them are."""
    return align_documents(read(spark, data_dir, "documents"), digests=True).withColumnRenamed("groups", "groups_sha256")
