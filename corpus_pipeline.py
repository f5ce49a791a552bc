"""A document table made ready for training: STAGES in order, each reading the last one's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm import contamination, language, line_dedup, pieces, simhash
from agora.llm.common import read_table
from agora.llm.jobs import piece_model_path
from agora.plans._io import materialize
from agora.session import fresh_output_dir

# Texts less like every language than this have none; ordinary prose scores 0.35 and more.
LEAST_LIKENESS = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language; fill in missing ``lang`` values.

    Without any ``lang`` value there is no language to know, and all documents stay.
    """
    profiles = language.train_profiles(docs)
    if not profiles:
        return docs
    known = language.identify(docs, profiles).where(
        (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LIKENESS))
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of every line and its near copies."""
    left = line_dedup.drop_repeated_lines(docs)
    return left.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else left


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return contamination.remove_overlapping(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece numbers of every text."""
    return docs.withColumn("tokens", pieces.encode(docs, piece_model_path()))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each stage's result is written in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), fresh_output_dir(spark, name.replace(" ", "-")))
    return docs
