"""Pack tokenised documents into training sequences of balanced attention cost.

The cost of a piece is linear in its length, for the dense layers, plus
quadratic, for attention. Pieces are taken in descending length, and each goes
to the sequence of lowest cost that still has room for it. What fits nowhere
whole is cut to fill the sequences up.

Every task packs the documents that it reads, a bounded group at a time, and
carries what is left over into the next group. So nothing is shuffled, memory
does not grow with the data, and only the end of a task is not a full sequence;
it is cut into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

SEQUENCE_TOKENS = 2048
#: Sequences that are filled side by side.
GROUP_SEQUENCES = 128
#: Attention costs as much as the dense layers for a piece of so many tokens.
BALANCED_TOKENS = 4096
END_OF_DOCUMENT = 1

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TextEncoder:
    """Byte-pair ids of whole texts, as little-endian 32-bit integers.

    The fast encoder gives up on very long runs of white space. Such texts go to
    the slower one of the same vocabulary, which gives the same ids.
    """

    def __init__(self, folder: str):
        self._folder = folder
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self._encoding = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})

    def encode(self, text: str) -> bytes:
        """The ids of a text, followed by the end-of-document id."""
        try:
            ids = self._encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            ids = self._slower.encode(text, add_special_tokens=False).ids
        return np.append(ids, END_OF_DOCUMENT).astype("<u4").tobytes()

    @cached_property
    def _slower(self) -> Tokenizer:
        return Tokenizer.from_file(os.path.join(self._folder, "byte_bpe_50k.json"))


@cache
def text_encoder(folder: str) -> TextEncoder:
    """The encoder of this process; it is kept from task to task."""
    return TextEncoder(folder)


def piece_cost(tokens: int) -> float:
    return tokens + tokens * tokens / BALANCED_TOKENS


def pack_group(pieces: list[tuple[int, int, int]], sequences: int, capacity: int) -> tuple[list[tuple[int, int, int, int]], list[tuple[int, int, int]]]:
    """Fill `sequences` sequences with (document, start, length) pieces that hold at least as many tokens.

    Returns (document, start, length, sequence) and the pieces left over.
    """
    room = np.full(sequences, capacity)
    cost = np.zeros(sequences)
    placed, waiting = [], []

    def put(document: int, start: int, length: int, at: int) -> None:
        placed.append((document, start, length, at))
        room[at] -= length
        cost[at] += piece_cost(length)

    for document, start, length in sorted(pieces, key=lambda p: -p[2]):
        at = int(np.argmin(np.where(room >= length, cost, np.inf)))
        if room[at] >= length:
            put(document, start, length, at)
        else:
            waiting.append((document, start, length))
    open_sequences = [int(i) for i in np.argsort(cost, kind="stable") if room[i]]
    while open_sequences:
        document, start, length = waiting.pop(0)
        taken = min(length, int(room[open_sequences[0]]))
        put(document, start, taken, open_sequences[0])
        if taken < length:
            waiting.insert(0, (document, start + taken, length - taken))
        if not room[open_sequences[0]]:
            open_sequences.pop(0)
    return placed, waiting


def _packed(tokenizer_dir: str | None, capacity: int, sequences: int, id_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_dir or os.environ["TOKENIZER_DIR"])
        first = TaskContext.get().partitionId() << 40
        # Name, length, and the ids from a start on, which are still to be packed.
        docs: dict[int, tuple[object, int, int, bytes]] = {}
        pieces: list[tuple[int, int, int]] = []
        count = tokens = 0

        def rows(placed: list[tuple[int, int, int, int]]) -> pa.RecordBatch:
            columns: list[list] = [[] for _ in range(7)]
            ends: dict[int, int] = {}
            for document, start, length, sequence in placed:
                name, doc_tokens, held_from, ids = docs[document]
                offset = ends.get(sequence, 0)
                ends[sequence] = offset + length
                at = 4 * (start - held_from)
                values = (name, start, length, doc_tokens, first + sequence, offset, ids[at : at + 4 * length])
                for column, value in zip(columns, values, strict=True):
                    column.append(value)
            types = [id_type, *[pa.int64()] * 5, pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

        def encoded() -> Iterator[tuple[object, bytes]]:
            for batch in batches:
                for name, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                    yield name, encoder.encode(text.as_py() or "")

        for document, (name, ids) in enumerate(encoded()):
            length = len(ids) // 4
            whole = length // capacity
            docs[document] = (name, length, 0, ids)
            for i in range(0, whole, sequences):
                filled = range(i, min(i + sequences, whole))
                yield rows([(document, j * capacity, capacity, count + j) for j in filled])
            count += whole
            if length % capacity:
                docs[document] = (name, length, whole * capacity, ids[4 * whole * capacity :])
                pieces.append((document, whole * capacity, length % capacity))
                tokens += length % capacity
            else:
                del docs[document]
            if tokens >= sequences * capacity:
                placed, pieces = pack_group(pieces, sequences, capacity)
                yield rows([(d, s, n, count + at) for d, s, n, at in placed])
                count += sequences
                tokens -= sequences * capacity
                docs = {d: docs[d] for d, _, _ in pieces}
        while tokens:
            full = tokens // capacity
            size = capacity if full else 1 << (tokens.bit_length() - 1)
            placed, pieces = pack_group(pieces, full or 1, size)
            yield rows([(d, s, n, count + at) for d, s, n, at in placed])
            count += full or 1
            tokens -= (full or 1) * size

    return run


def pack_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", tokenizer_dir: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into sequences of `sequence_tokens` tokens.

    `tokenizer_dir` holds the vocabulary; by default each task takes the folder
    that the environment variable TOKENIZER_DIR names. Returns one row per
    piece: `id_column`, `start` (tokens of its document before it), `length`,
    `doc_tokens`, `sequence_id`, `offset` (tokens of its sequence before it) and
    `ids` (little-endian 32-bit integers).

    A NULL or empty text is a document of its end id alone. Rows with repeated
    or NULL ids are documents of their own. Of a very long text, only the tokens
    behind its last full sequence are held until they are packed. An empty table
    gives no rows. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = texts.schema["id"].dataType
    schema = f"id {kind.simpleString()}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    pieces = texts.mapInArrow(_packed(tokenizer_dir, sequence_tokens, GROUP_SEQUENCES, to_arrow_type(kind)), schema)
    return pieces.withColumnRenamed("id", id_column)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences, each piece with a checksum of its ids."""
    pieces = pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
