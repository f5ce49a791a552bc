"""Jobs over the tables of a folder; each takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm import (contamination, language, line_dedup, page_text, phrases, pieces, quality, sharding, simhash,
                       whitening, word_model)
from agora.llm.common import checksum_rest, read_table


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = checksum_rest("doc_id", 5) == 0
    model = quality.train_quality(docs, read_table(spark, sf_dir, "labels").where(~held_out))
    scored = quality.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"), "lines", "good_lines")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that stand in a passage of a benchmark item."""
    found = contamination.find_overlaps(read_table(spark, sf_dir, "documents").select("doc_id", "text"),
                                        read_table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "longest", "spans")


def piece_model_path() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece numbers of every document, and whether decoding them gives its text back."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    path = model_path or piece_model_path()
    encoded = docs.withColumn("tokens", pieces.encode(docs, path))
    decoded = encoded.withColumn("decoded", pieces.decode(docs, path))
    return decoded.select("doc_id", F.size("tokens").cast("bigint").alias("n_tokens"), "tokens",
                          (F.col("decoded") == F.col("text")).alias("restored"))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The text of every document without lines that occurred before."""
    return line_dedup.drop_repeated_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = checksum_rest("doc_id", 4) == 2
    profiles = language.train_profiles(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text"), profiles).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of documents like it."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_text(read_table(spark, sf_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def text_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    held_out = checksum_rest("doc_id", 7) == 2
    scored = word_model.score_texts(read_table(spark, sf_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def shuffled_documents(spark: SparkSession, sf_dir: str, shards: int = 8) -> DataFrame:
    """Every document's place in a uniform shuffle over shards of equal row counts."""
    placed = sharding.shuffle_into_shards(read_table(spark, sf_dir, "documents").select("doc_id", "text"), shards)
    text = F.coalesce("text", F.lit(""))
    return placed.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                         F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def whitened_embeddings(spark: SparkSession, sf_dir: str, components: int = 32) -> DataFrame:
    """The leading whitened components of every embedding, in steps of 1/64 above a large offset."""
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    vectors = (read_table(spark, sf_dir, "embeddings").where(whitening.is_usable(F.col("embedding")))
               .select("vec_id", steps.alias("x")))
    model = whitening.fit(vectors, "x", components)
    sums = F.lit(list(model.sums)).cast("array<bigint>")
    shares = F.lit((model.variances / model.total_variance).tolist()).cast("array<double>")
    deviation = F.aggregate(F.zip_with("x", sums, lambda x, s: x * model.n - s), F.lit(0).cast("bigint"),
                            lambda total, d: total + d * d)
    # One struct for each row, so that the deviation isn't worked out again for each component.
    row = F.inline(F.array(F.struct(deviation.alias("deviation"), "whitened")))
    return (whitening.whiten(vectors, "x", model).select("vec_id", row)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"),
                    "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"),
                    F.lit(whitening.identity_error(vectors, "x", model)).alias("identity_error")))


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of the documents whose words belong together most, for each language."""
    return phrases.collocations(phrases.frequent_phrases(read_table(spark, sf_dir, "documents")))
