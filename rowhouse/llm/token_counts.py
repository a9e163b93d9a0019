"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a text; dynamic programming over
the end positions carries the best score and its number of pieces. Ties go to the path that
the tokenizer takes: of equally good last pieces, the longest. A character that no piece
covers costs the lowest score less ten and counts as its UTF-8 bytes.

Pieces never cross the start of a word, so words are counted one by one and remembered
within a task. Defined results: null and empty texts have no tokens; text is counted whole;
only the id and the text are read.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowhouse.workers import ship_by_value

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
#: Words remembered by a task, and the longest of them.
REMEMBERED_WORDS = 250_000
REMEMBERED_LENGTH = 64


class Vocabulary(NamedTuple):
    """Pieces that text can match, with their scores; spaces are written as U+2581."""

    scores: dict[str, float]
    dummy_prefix: bool = True


def read_vocabulary(model_file: str) -> Vocabulary:
    """The matchable pieces of a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    return Vocabulary(
        {
            model.id_to_piece(i): model.get_score(i)
            for i in range(model.get_piece_size())
            if not any(kind(i) for kind in special)
        }
    )


class WordCounts(dict):
    """Word -> number of pieces on its best path."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.unknown = min(vocabulary.scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()

    def __missing__(self, word: str) -> int:
        count = self.best_path(word)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = count
        return count

    def best_path(self, word: str) -> int:
        scores, counts = [0.0], [0]
        matches = iter(self.pieces.iter(word)) if len(self.pieces) else iter(())
        end, match = next(matches, (None, None))
        for at, character in enumerate(word):
            best, count, alone = None, 0, False
            while end == at:  # longest piece first
                length, score = match
                start = at + 1 - length
                alone |= length == 1
                if best is None or scores[start] + score > best:
                    best, count = scores[start] + score, counts[start] + 1
                end, match = next(matches, (None, None))
            if not alone and (best is None or scores[at] + self.unknown > best):
                best = scores[at] + self.unknown
                count = counts[at] + len(character.encode("utf-8", "surrogatepass"))
            scores.append(best)
            counts.append(count)
        return counts[-1]


def words_can_split(vocabulary: Vocabulary) -> bool:
    """True if no piece has a space mark after another character."""
    return not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in vocabulary.scores)


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``n_chars`` and ``n_tokens`` of every whole text."""
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    split = words_can_split(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordCounts(vocabulary)
        count, find = words.__getitem__, re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        for batch in batches:
            totals = []
            for text in batch.column("text").to_pylist():
                if not text:
                    totals.append(0)
                    continue
                marked = (SPACE if vocabulary.dummy_prefix else "") + text.replace(" ", SPACE)
                totals.append(sum(map(count, find(marked))) if split else words.best_path(marked))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_chars"), pa.array(totals, pa.int64())],
                names=[id_col, "n_chars", "n_tokens"],
            )

    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.length(text_col), F.lit(0)).cast("long").alias("n_chars"),
        F.col(text_col).cast("string").alias("text"),
    )
    return rows.mapInArrow(run, f"`{id_col}` {kind}, n_chars long, n_tokens long")


ship_by_value(__name__)
