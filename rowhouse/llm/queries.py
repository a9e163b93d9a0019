"""The operators of this subpackage applied to stored tables.

Each function reads whole tables from ``data_dir`` and returns one row per document, query or
conversation. Tokenizer files are read from ``tokenizer_dir``, by default the folder named by the
environment variable ``TOKENIZER_DIR``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowhouse.llm import (
    byte_bpe,
    exact_dedup,
    license_scan,
    neighbours,
    ngram_join,
    quality_classifier,
    ranked_search,
    source_mixing,
    span_dedup,
    token_counts,
)
from rowhouse.llm.staging import staged
from rowhouse.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"
#: A document passes with at least this probability of good quality.
PASS_SCORE = 0.3


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by a hash of the id; the quality model never sees their labels."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def token_count(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Characters and tokens of every document."""
    vocabulary = token_counts.read_vocabulary(tokenizer_file(PIECES_FILE, tokenizer_dir))
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), vocabulary)


def quality_model(spark: SparkSession, data_dir: str) -> quality_classifier.QualityModel:
    """The quality model trained on the labels that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out(F.col("doc_id")))
    return quality_classifier.fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document, and whether its label was held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality_classifier.score_quality(docs, quality_model(spark, data_dir))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= PASS_SCORE).cast("int").alias("predicted"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weights 5, 2, 1 takes."""
    docs = read_table(spark, data_dir, "documents")
    rows = source_mixing.with_draws(docs, F.array("source"))
    rows = rows.select("doc_id", "source_set", "draw", source_mixing.word_count(F.col("text")).alias("size"))
    rows = staged(rows, "document-sizes")
    return source_mixing.with_copies(rows, source_mixing.plan_mix(rows)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    ranks = byte_bpe.read_ranks(tokenizer_file(RANKS_FILE, tokenizer_dir))
    encoded = byte_bpe.encode(read_table(spark, data_dir, "documents"), ranks)
    return byte_bpe.decode(encoded, ranks, keep_ids=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every document under links of 90 % shared three-word shingles."""
    return ngram_join.near_duplicates(read_table(spark, data_dir, "documents"), n=3, percent=90)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages that occur earlier in the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return span_dedup.drop_repeated_spans(docs).select(
        "doc_id", "text", "removed_sentences", (F.col("removed_sentences") > 0).alias("changed")
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which copy of every document's text stays, without regard to the case of A-Z."""
    return exact_dedup.exact_copies(read_table(spark, data_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to every benchmark item, to find leaked test questions."""
    found = ranked_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")
