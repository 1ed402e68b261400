"""Fill-in-the-middle examples: texts cut in three, with the middle moved to the end.

Cuts are counted in code points, but texts are held as UTF-8 bytes. A rolling hash
cuts every text into chunks by its content, so passages that texts share become
equal chunks. What a chunk adds to its text (code points, markers inside, the
bytes at its ends) is kept in a cache under the chunk's whole content. Adding up
the chunks' counts finds the chunk that holds a cut, and only that one is searched.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from leadlake.llm.text_hash import mixed, text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_PREFIX, _SUFFIX, _MIDDLE = (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))
#: So many texts in a hundred are cut, and so many of these begin with their suffix.
CUT_PERCENT, SUFFIX_FIRST_PERCENT = 90, 20

#: One byte position in 2**CHUNK_BITS ends a chunk; no chunk is longer than LONGEST_CHUNK bytes.
CHUNK_BITS, LONGEST_CHUNK = 11, 1 << 14
CACHED_CHUNKS = 4096
_CONTINUATION = bytes(range(0x80, 0xC0))
_GEAR = (mixed(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)

#: The query's result as DuckDB SQL over `documents`.
FILL_MIDDLE_SQL = """
WITH numbers AS (
    SELECT doc_id, coalesce(text, '') AS text, length(coalesce(text, '')) AS n, sha256('1:' || doc_id) AS h FROM documents
), cuts AS (
    SELECT doc_id, text, n,
           least(('0x' || h[1:8])::BIGINT % (n + 1), ('0x' || h[9:16])::BIGINT % (n + 1)) AS a,
           greatest(('0x' || h[1:8])::BIGINT % (n + 1), ('0x' || h[9:16])::BIGINT % (n + 1)) AS b,
           CASE WHEN n = 0 OR contains(text, '<P>') OR contains(text, '<S>') OR contains(text, '<M>')
                     OR ('0x' || h[17:24])::BIGINT % 100 >= 90 THEN 'plain'
                WHEN ('0x' || h[25:32])::BIGINT % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM numbers
)
SELECT doc_id, n, form,
       CASE WHEN form <> 'plain' THEN a END AS prefix_chars, CASE WHEN form <> 'plain' THEN b - a END AS middle_chars,
       sha256(CASE form WHEN 'plain' THEN text
           WHEN 'psm' THEN '<P>' || left(text, a) || '<S>' || substr(text, b + 1) || '<M>' || substr(text, a + 1, b - a)
           ELSE '<S>' || substr(text, b + 1) || '<P>' || left(text, a) || '<M>' || substr(text, a + 1, b - a) END) AS output_sha256,
       sha256(text) AS restored_sha256
FROM cuts
"""


class ChunkSummary(NamedTuple):
    """What a chunk adds to its text: code points that begin in it, whether a marker lies in it, and its ends."""

    points: int
    marked: bool
    head: bytes
    tail: bytes


def _marked(part: bytes) -> bool:
    return _PREFIX in part or _SUFFIX in part or _MIDDLE in part


@lru_cache(maxsize=CACHED_CHUNKS)
def chunk_summary(chunk: bytes) -> ChunkSummary:
    """The summary of a chunk, remembered for equal ones."""
    return ChunkSummary(len(chunk.translate(None, _CONTINUATION)), _marked(chunk), chunk[:2], chunk[-2:])


def chunk_ends(raw: np.ndarray) -> np.ndarray:
    """Positions behind which the last 16 bytes ask for a cut."""
    rolling = _GEAR[raw]
    for width in (1, 2, 4, 8):
        rolling[width:] += rolling[:-width] << np.uint32(width)
    return np.flatnonzero(rolling >> np.uint32(32 - CHUNK_BITS) == 0) + 1


def chunks_of(text: bytes, ends: list[int]) -> list[bytes]:
    """The text cut at `ends`, and within longer stretches after every LONGEST_CHUNK bytes."""
    chunks, start = [], 0
    for end in [*ends, len(text)]:
        chunks += [text[at : min(at + LONGEST_CHUNK, end)] for at in range(start, end, LONGEST_CHUNK)]
        start = end
    return chunks


class ChunkedText:
    """A text's length in code points, whether it holds a marker, and where its n-th code point begins."""

    def __init__(self, text: bytes, ends: list[int]):
        self._chunks = chunks_of(text, ends)
        found = [chunk_summary(chunk) for chunk in self._chunks]
        self._points = [0, *accumulate(s.points for s in found)]
        self._bytes = [0, *accumulate(map(len, self._chunks))]
        self.length = self._points[-1]
        self.marked = any(s.marked for s in found)
        edge = b""
        for summary in found:
            self.marked = self.marked or _marked(edge + summary.head)
            edge = (edge + summary.tail)[-2:]

    def byte_of(self, point: int) -> int:
        """The byte at which code point number `point` begins; the end of the text for its length."""
        if point == self.length:
            return self._bytes[-1]
        at = bisect_right(self._points, point) - 1
        inside = np.frombuffer(self._chunks[at], np.uint8)
        return self._bytes[at] + int(np.flatnonzero((inside & 0xC0) != 0x80)[point - self._points[at]])


def rearranged(text: bytes, ends: list[int], draws: tuple[int, int, int, int]) -> tuple[int, str, int | None, int | None, bytes]:
    """(length, form, code points of the prefix, of the middle, output) of one text."""
    chunked = ChunkedText(text, ends)
    n = chunked.length
    if not n or draws[2] % 100 >= CUT_PERCENT or chunked.marked:
        return n, "plain", None, None, text
    first, second = sorted((draws[0] % (n + 1), draws[1] % (n + 1)))
    a, b = chunked.byte_of(first), chunked.byte_of(second)
    before, after = _PREFIX + text[:a], _SUFFIX + text[b:]
    suffix_first = draws[3] % 100 < SUFFIX_FIRST_PERCENT
    output = (after + before if suffix_first else before + after) + _MIDDLE + text[a:b]
    return n, "spm" if suffix_first else "psm", first, second - first, output


def _rearranged(id_type: pa.DataType):
    names = ["id", "n", "form", "prefix_chars", "middle_chars", "output"]
    types = [id_type, pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, raw, offsets in text_slices(batch.column("text")):
                cuts = chunk_ends(raw)
                bounds = np.searchsorted(cuts, offsets)
                part = batch.slice(first, end - first)
                draws = zip(*(part.column(f"h{i}").to_pylist() for i in range(1, 5)), strict=True)
                rows = []
                for i, (name, drawn) in enumerate(zip(part.column("id").to_pylist(), draws, strict=True)):
                    text = raw[offsets[i] : offsets[i + 1]].tobytes()
                    ends = cuts[bounds[i] : bounds[i + 1]] - offsets[i]
                    rows.append((name, *rearranged(text, ends[ends > 0].tolist(), drawn)))
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return run


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 1) -> DataFrame:
    """Move the middle of most texts to their end, behind markers.

    The id and `seed` alone decide how a text is cut. Returns `id_column`, `n`
    (code points of the text), `form`, `prefix_chars`, `middle_chars` (NULL if
    plain) and `output`:

    * `psm`: `<P>` prefix `<S>` suffix `<M>` middle
    * `spm`: `<S>` suffix `<P>` prefix `<M>` middle
    * `plain`: the text as it is, for one text in ten, and for those that are empty
      or hold a marker themselves.

    NULL texts count as empty, and a NULL id as an empty one. Rows with repeated ids
    are cut by the same draws. Very long texts are cut like all others; one text is
    held in memory at a time. Other columns are ignored.
    """
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(hashed, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).select("id", "text", *draws)
    kind = texts.schema["id"].dataType
    schema = f"id {kind.simpleString()}, n long, form string, prefix_chars long, middle_chars long, output binary"
    rows = texts.mapInArrow(_rearranged(to_arrow_type(kind)), schema)
    return rows.withColumn("output", F.col("output").cast("string")).withColumnRenamed("id", id_column)


def restored_text(output: Column, form: Column) -> Column:
    """The original text, read from an output and its form."""

    def between(start: str, end: str) -> Column:
        """What lies between the first `start` and the first `end`."""
        begin = F.locate(start, output) + len(start)
        return F.substring(output, begin, F.locate(end, output) - begin)

    middle = F.substring(output, F.locate(MIDDLE, output) + len(MIDDLE), F.length(output))
    psm = F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE))
    spm = F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def documents_fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in fill-in-the-middle form, with digests of the output and of the text restored from it."""
    rows = fill_in_middle(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    restored = F.sha2(restored_text(F.col("output"), F.col("form")), 256)
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), restored.alias("restored_sha256"))
