"""Byte-level BPE encoding and decoding with DuckDB recursive queries inside each partition.

Spark splits the documents over tasks. A task cuts its texts into pieces with the
tokenizer's split pattern, and encodes the distinct new pieces of a batch in one recursive
query: token-position rows join the merge table, each piece's leftmost lowest-ranked pair
is contracted, and a piece leaves the recursion when nothing more merges. Decoding joins
ids with the vocabulary and concatenates their bytes in order.

Defined results: a null or empty text has no tokens; text is encoded whole and without
special tokens; repeated rows are encoded alike; other columns of the input are ignored.
"""

import base64
import heapq
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowhouse.workers import in_slices, ship_by_value

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

#: Longer pieces are merged with a heap: the recursion takes one step for each merge.
RECURSION_BYTES = 48
#: Rows, and bytes of text or of ids, that a task works on at once; a longer row stands alone.
ROWS_AT_ONCE = 10_000
TEXT_BYTES = 1_000_000
IDS_BYTES = 400_000
#: Pieces handled by one query, and encoded pieces remembered by one task.
PIECES_PER_QUERY = 20_000
REMEMBERED_PIECES = 250_000

#: Stands after the last token of a piece and merges with nothing.
END = -1

# Positions count through all pieces and stay below 2^24.
ENCODE_SQL = f"""
WITH RECURSIVE state(piece, pos, token, done) AS (
    SELECT piece, pos, token, false FROM start_tokens
    UNION ALL
    (WITH pairs AS (
        SELECT piece, pos, token, lead(token) OVER in_order AS following,
               lag(pos) OVER in_order AS before
        FROM state WHERE NOT done WINDOW in_order AS (ORDER BY pos)
    ), best AS (
        SELECT piece, min(merged::BIGINT * 16777216 + pos) AS choice
        FROM pairs JOIN merges ON token = merges.first_token AND following = merges.second_token
        GROUP BY piece
    )
    SELECT piece, pos,
           CASE WHEN pos = choice % 16777216 THEN (choice // 16777216)::INTEGER ELSE token END,
           choice IS NULL
    FROM pairs LEFT JOIN best USING (piece)
    WHERE choice IS NULL OR before IS NULL OR before <> choice % 16777216)
)
SELECT piece, token FROM state WHERE done AND token <> {END} ORDER BY pos
"""

DECODE_SQL = """
SELECT doc, list(bytes ORDER BY pos) AS pieces
FROM ids JOIN vocabulary USING (token) GROUP BY doc
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file (base64 token, space, rank)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Every way to build a token from two others: first_token, second_token, merged."""
    rows = [
        (ranks[token[:cut]], ranks[token[cut:]], rank)
        for token, rank in ranks.items()
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    first, second, merged = np.array(rows, dtype=np.int32).reshape(-1, 3).T
    return pa.table({"first_token": first, "second_token": second, "merged": merged})


def positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group number and position inside the group for groups of the given lengths."""
    starts = np.cumsum(lengths) - lengths
    return (
        np.repeat(np.arange(len(lengths), dtype=np.int32), lengths),
        (np.arange(lengths.sum()) - np.repeat(starts, lengths)).astype(np.int32),
    )


def merge_with_heap(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges for one long piece, in n log n steps."""
    size = len(piece)
    end = list(range(1, size + 1))
    before = list(range(-1, size - 1))
    waiting = [
        (ranks[piece[i : i + 2]], i, i + 2) for i in range(size - 1) if piece[i : i + 2] in ranks
    ]
    heapq.heapify(waiting)
    while waiting:
        _, start, stop = heapq.heappop(waiting)
        middle = end[start]
        if middle < 0 or middle >= size or end[middle] != stop:
            continue  # one of the two tokens has been merged otherwise
        end[start], end[middle] = stop, -1
        if stop < size:
            before[stop] = start
        for a, b in ((start, end[stop] if stop < size else -1), (before[start], stop)):
            if a >= 0 and b >= 0 and (rank := ranks.get(piece[a:b])) is not None:
                heapq.heappush(waiting, (rank, a, b))
    tokens, start = [], 0
    while start < size:
        tokens.append(ranks[piece[start : end[start]]])
        start = end[start]
    return tokens


class PieceIds(dict):
    """Encoded pieces: text piece -> ids as little-endian 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.byte_tokens = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.db = duckdb.connect(config={"threads": 1})
        merges = merge_table(ranks)
        self.db.register("merge_rows", merges)
        self.db.execute("CREATE TABLE merges AS SELECT * FROM merge_rows")

    def learn(self, pieces: set[str]) -> None:
        """Encode the pieces that are not known yet."""
        if len(self) > REMEMBERED_PIECES:
            self.clear()
        new: list[str] = []
        for piece in pieces - self.keys():
            data = piece.encode()
            if (rank := self.ranks.get(data)) is not None:
                self[piece] = rank.to_bytes(4, "little")
            elif len(data) > RECURSION_BYTES:
                self[piece] = np.array(merge_with_heap(data, self.ranks), dtype="<u4").tobytes()
            else:
                new.append(piece)
        for at in range(0, len(new), PIECES_PER_QUERY):
            self.contract(new[at : at + PIECES_PER_QUERY])

    def contract(self, pieces: list[str]) -> None:
        data = [piece.encode() + b"\0" for piece in pieces]
        lengths = np.array([len(x) for x in data])
        piece, _ = positions(lengths)
        pos = np.arange(len(piece), dtype=np.int32)
        tokens = self.byte_tokens[np.frombuffer(b"".join(data), dtype=np.uint8)]
        tokens[np.cumsum(lengths) - 1] = END
        self.db.register("start_tokens", pa.table({"piece": piece, "pos": pos, "token": tokens}))
        found = self.db.execute(ENCODE_SQL).fetchnumpy()
        ids = found["token"].astype("<u4").tobytes()
        ends = 4 * np.cumsum(np.bincount(found["piece"], minlength=len(pieces)))
        start = 0
        for name, end in zip(pieces, ends.tolist()):
            self[name] = ids[start:end]
            start = end


def encode(
    docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col`` and ``ids``: the token ids of the whole text, as little-endian 32-bit integers."""
    kind = docs.select(id_col).schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, find = PieceIds(ranks), regex.compile(SPLIT_PATTERN).findall
        for part in in_slices(batches, ROWS_AT_ONCE, TEXT_BYTES):
            pieces = [find(text or "") for text in part.column("text").to_pylist()]
            known.learn(set().union(*pieces))
            ids = [b"".join(map(known.__getitem__, found)) for found in pieces]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(ids, pa.binary())], names=[id_col, "ids"]
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"`{id_col}` {kind}, ids binary")


def decode(
    encoded: DataFrame,
    ranks: dict[bytes, int],
    id_col: str = "doc_id",
    ids_col: str = "ids",
    keep_ids: bool = False,
) -> DataFrame:
    """``id_col`` and ``bytes``: the text's UTF-8 bytes, read back from ``ids_col``.

    ``keep_ids`` adds ``ids`` as they were given.
    """
    kind = encoded.select(id_col).schema[0].dataType.simpleString()
    names = [id_col, "bytes", *["ids"] * keep_ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        db = duckdb.connect(config={"threads": 1})
        tokens = np.array(list(ranks.values()), dtype=np.int32)
        db.register("token_rows", pa.table({"token": tokens, "bytes": list(ranks)}))
        db.execute("CREATE TABLE vocabulary AS SELECT * FROM token_rows")
        for part in in_slices(batches, ROWS_AT_ONCE, IDS_BYTES):
            ids = [x or b"" for x in part.column("ids").to_pylist()]
            doc, pos = positions(np.array([len(x) // 4 for x in ids]))
            token = np.frombuffer(b"".join(ids), dtype="<u4").astype(np.int32)
            db.register("ids", pa.table({"doc": doc, "pos": pos, "token": token}))
            found = db.sql(DECODE_SQL).to_arrow_table()
            texts = dict(zip(found["doc"].to_pylist(), joined(found["pieces"])))
            data = pa.array([texts.get(k, b"") for k in range(len(ids))], pa.binary())
            columns = [part.column("id"), data, *[part.column("ids")] * keep_ids]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    return rows.mapInArrow(run, f"`{id_col}` {kind}, bytes binary" + ", ids binary" * keep_ids)


def joined(lists: pa.ChunkedArray) -> Iterator[bytes]:
    """The concatenated values of each list of byte strings."""
    for chunk in lists.chunks:
        values = chunk.flatten().cast(pa.large_binary())
        ends = np.frombuffer(values.buffers()[1], dtype=np.int64)[values.offset :]
        data = memoryview(values.buffers()[2] or b"")
        at = np.concatenate([[0], np.cumsum(chunk.value_lengths().to_numpy(zero_copy_only=False))])
        for start, end in zip(ends[at[:-1]].tolist(), ends[at[1:]].tolist()):
            yield bytes(data[start:end])


ship_by_value(__name__)
