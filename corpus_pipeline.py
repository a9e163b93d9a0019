"""From raw documents to token ids for training.

``run(spark, data_dir)`` applies ``STAGES`` in order to the table ``documents``. Every stage gets
what the one before it kept, as a stored table, and all but the last return documents in their
own columns. A stage is ``function(spark, docs, data_dir)``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowhouse.llm import byte_bpe, exact_dedup, ngram_join, quality_classifier, source_mixing
from rowhouse.llm.queries import PASS_SCORE, RANKS_FILE, held_out, tokenizer_file
from rowhouse.llm.staging import staged
from rowhouse.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model, trained on the table ``labels``, rejects."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out(F.col("doc_id")))
    model = quality_classifier.fit_quality_model(docs, labels)
    scored = quality_classifier.score_quality(docs, model, score_col="__quality")
    return scored.filter(F.col("__quality") >= PASS_SCORE).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group linked by 80 % shared five-word shingles."""
    return ngram_join.drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents, some of them repeatedly, so that the sources reach their target weights."""
    return source_mixing.mix(docs, F.array("source"))


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document (little-endian, 32 bits), with the digest of the text that they decode to."""
    ranks = byte_bpe.read_ranks(tokenizer_file(RANKS_FILE))
    return byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks, keep_ids=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        "ids",
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality", good_quality),
    ("exact copies", without_copies),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written before the next begins."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
