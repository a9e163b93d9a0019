"""Text quality scores from averaged subword embeddings.

Every word, pair of neighbouring words and character n-gram of a text is hashed to a learned
vector; the text is the average of its vectors, and a softmax over a linear layer gives the
class probabilities. The model is trained by stochastic gradient descent in numpy on at most
``max_rows`` labelled documents, chosen by a hash of their id, so its cost does not grow with
the corpus. For scoring, the linear layer is applied to the vectors beforehand: the average
of those numbers is the same as the layer on the averaged vectors.

Defined results: null and empty texts get the score of the bias alone; labels other than 0
and 1 are ignored, and a document with both labels trains as 0; without labels every score is
0.5. Texts are read whole; ids, labels and other columns are no inputs of a score.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from rowhouse.workers import in_slices, ship_by_value

#: Odd multipliers for polynomial hashes modulo 2^64.
BASE = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xC2B2AE3D27D4EB4F)
CHAR_NGRAMS = (3, 4)
#: Hash of a word followed by itself, whatever the word is.
REPEATED_WORD = np.uint64(1)


class QualityModel(NamedTuple):
    """Per-bucket contribution to the log odds of class 1, and the bias."""

    odds: np.ndarray
    bias: float


def buckets_of(text: str, bits: int) -> np.ndarray:
    """Bucket of every word, word pair and character n-gram of the text, repeats included.

    Runs of white space count as one space; a character n-gram may begin or end with it.
    """
    words = text.encode("utf-8", "surrogatepass").split()
    if not words:
        return np.empty(0, dtype=np.int64)
    data = np.frombuffer(b" " + b" ".join(words) + b" ", dtype=np.uint8)
    space = data == 32
    codes = data.astype(np.uint64)
    shift = np.uint64(64 - bits)
    found = []
    gram, inner = codes, np.zeros(len(data), dtype=bool)
    for size in range(2, max(CHAR_NGRAMS) + 1):
        gram = gram[:-1] * BASE + codes[size - 1 :]
        inner = inner[:-1] | (space[size - 2 : -1] if size > 2 else False)
        if size in CHAR_NGRAMS:
            found.append(gram[~inner] * MIX >> shift)
    at = np.arange(len(data))
    place = at - np.maximum.accumulate(np.where(space, at, 0))
    powers = np.cumprod(np.full(int(place.max()) + 1, BASE))
    letters = np.where(space, np.uint64(0), codes * powers[place])
    hashes = np.add.reduceat(letters, np.flatnonzero(space)[:-1])
    pairs = np.where(hashes[:-1] == hashes[1:], REPEATED_WORD, hashes[:-1] * BASE + hashes[1:])
    found += [hashes * MIX >> shift, pairs * MIX >> shift]
    return np.concatenate(found).astype(np.int64)


def train(
    texts: list[str], labels: list[int], bits: int, size: int, epochs: int, rate: float, seed: int
) -> QualityModel:
    """Fit vectors and softmax layer by one gradient step per document and epoch."""
    random = np.random.default_rng(seed)
    vectors = (random.random((1 << bits, size)) - 0.5) / size
    layer, bias = np.zeros((size, 2)), np.zeros(2)
    rows = (np.unique(buckets_of(text, bits), return_counts=True) for text in texts)
    rows = [
        (buckets.astype(np.int32), (counts / max(1, counts.sum())).astype(np.float32)) for buckets, counts in rows
    ]
    step, steps = 0, epochs * len(rows)
    for _ in range(epochs):
        for k in random.permutation(len(rows)):
            buckets, share = rows[k]
            hidden = share @ vectors[buckets]
            odds = np.exp(hidden @ layer + bias - (hidden @ layer + bias).max())
            error = odds / odds.sum() - np.eye(2)[labels[k]]
            now = rate * (1 - step / steps)
            back = layer @ error
            layer -= now * np.outer(hidden, error)
            bias -= 0.1 * now * error
            vectors[buckets] -= now * np.outer(share * len(buckets) ** 0.5, back)
            step += 1
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    bits: int = 18,
    size: int = 8,
    epochs: int = 5,
    rate: float = 1.0,
    seed: int = 7,
) -> QualityModel:
    """Train on at most ``max_rows`` rows of ``labels`` (doc_id, quality), joined with their texts."""
    chosen = (
        labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(chosen), "doc_id").toPandas()
    sample = sample.sort_values(["doc_id", "text"])
    return train(sample["text"].tolist(), sample["quality"].tolist(), bits, size, epochs, rate, seed)


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "quality_score"
) -> DataFrame:
    """``docs`` with ``score_col``: the probability (0 to 1) of class 1 for each whole text."""
    bits = len(model.odds).bit_length() - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            odds = []
            for text in batch.column(text_col).to_pylist():
                buckets = buckets_of(text or "", bits)
                odds.append(float(model.odds[buckets].mean(dtype=np.float64)) if len(buckets) else 0.0)
            log_odds = np.clip(np.array(odds, dtype=np.float64) + model.bias, -700, 700)
            scores = 1 / (1 + np.exp(-log_odds))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, score_col])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(score_col, DoubleType())]))


ship_by_value(__name__)
