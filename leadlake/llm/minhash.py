"""Near-duplicate groups of documents by min-max hashing.

Documents are compared as sets of word shingles. Under each random permutation
both the smallest and the largest shingle are kept, so `PERMUTATIONS` hash
evaluations give twice as many signature values. `BANDS` groups of `BAND_VALUES`
values put documents into buckets; inside a bucket, all sets are compared in
full, in blocks, so that a link is never accepted from a signature alone.

A pair of documents at the similarity threshold misses every bucket with a
probability of (1 - 0.8 ** 5) ** 30, less than one in 100,000; more similar
pairs miss it far less often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.llm.graph import smallest_ids, spanning_links
from leadlake.llm.text_hash import WHITE_SPACE_WORDS, mixed, text_slices, window_hashes, word_hashes
from leadlake.operators.components import join_counted

PERMUTATIONS = 75
BANDS, BAND_VALUES = 30, 5
SIMILARITY_PERCENT = 80
#: A block of a bucket holds about so many documents and shingles at most.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1024, 1_000_000

_draw = np.random.default_rng(20240607)
_FACTORS = _draw.integers(0, 1 << 63, PERMUTATIONS, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _draw.integers(0, 1 << 63, PERMUTATIONS, np.uint64)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, one without words has none."""
    for row, end, raw, offsets in text_slices(texts):
        hashes, bounds = word_hashes(raw, offsets, WHITE_SPACE_WORDS)
        windows = window_hashes(hashes, words)
        for i in range(end - row):
            start, stop = bounds[i], bounds[i + 1]
            if stop - start >= words:
                yield np.unique(windows[start : stop - words + 1])
            else:
                yield window_hashes(hashes[start:stop], stop - start) if stop > start else np.zeros(0, np.uint64)


def min_max_signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest and largest shingle under each permutation, of a set that is not empty."""
    low = np.full(PERMUTATIONS, np.iinfo(np.uint64).max)
    high = np.zeros(PERMUTATIONS, np.uint64)
    for i in range(0, len(shingles), 1024):
        permuted = np.multiply.outer(_FACTORS, shingles[i : i + 1024]) + _SHIFTS[:, None]
        np.minimum(low, permuted.min(axis=1), out=low)
        np.maximum(high, permuted.max(axis=1), out=high)
    return np.concatenate([low, high])


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key for each band; equal keys of different bands do not meet."""
    values = mixed(signature.reshape(BAND_VALUES, BANDS))
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in values:
        keys = mixed(keys + row)
    return keys


def set_node(shingles: np.ndarray) -> int:
    """A 64-bit name of a whole shingle set, the same for equal sets."""
    total = mixed(shingles ^ np.uint64(0xA24BAED4963EE407)).sum(dtype=np.uint64)
    return int(mixed(np.array([total + np.uint64(len(shingles))])).view(np.int64)[0])


def _described(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, keys = [], [], []
            seen: dict[int, list[int]] = {}
            for shingles in shingle_sets(batch.column("text"), words):
                sizes.append(len(shingles))
                if not len(shingles):
                    nodes.append(None)
                    keys.append(None)
                    continue
                node = set_node(shingles)
                if node not in seen:
                    seen[node] = band_keys(min_max_signature(shingles)).view(np.int64)
                nodes.append(node)
                keys.append(seen[node])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "n_shingles", "node", "bands"],
            )

    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for s in shingle_sets(batch.column("text"), words) if len(s)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_node(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["node", "shingles"],
            )

    return run


def similar_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Boolean matrix of the sets whose intersection is at least `percent` of their union, compared in full."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        common = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        near = 100 * common >= percent * (sizes.sum() - common)
        return np.array([[True, near], [near, True]])
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    present = np.zeros(ids.max() + 1, np.int32)
    near = np.zeros((len(sets), len(sets)), bool)
    for i in range(len(sets)):
        own = ids[starts[i] : starts[i + 1]]
        present[own] = 1
        common = np.add.reduceat(present[ids[starts[i] :]], starts[i:-1] - starts[i])
        present[own] = 0
        near[i, i:] = near[i:, i] = 100 * common >= percent * (sizes[i] + sizes[i:] - common)
    return near


def _linked(percent: int):
    def links(nodes: list[int], sets: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(nodes, np.int64)
        near = similar_pairs([np.frombuffer(s, np.uint64) for s in sets], percent)
        rows, roots = spanning_links(*np.nonzero(near), len(ids))
        return ids[rows], ids[roots]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, nodes, sets = None, [], []
        for batch in batches:
            found: list[tuple[np.ndarray, np.ndarray]] = []
            for key, node, shingles in zip(*(batch.column(c).to_pylist() for c in ("block", "node", "shingles")), strict=True):
                if key != block:
                    if len(nodes) > 1:
                        found.append(links(nodes, sets))
                    block, nodes, sets = key, [], []
                nodes.append(node)
                sets.append(shingles)
            yield _link_batch(found)
        if len(nodes) > 1:
            yield _link_batch([links(nodes, sets)])

    return run


def _link_batch(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    ends = [np.concatenate([np.zeros(0, np.int64), *(f[i] for f in found)]) for i in (0, 1)]
    return pa.RecordBatch.from_arrays([pa.array(e, pa.int64()) for e in ends], ["a", "b"])


def _blocks(members: DataFrame) -> DataFrame:
    """Rows (`block`, `node`): the blocks in which the members of each bucket meet.

    Buckets with the same members are compared once. A bucket too large for one
    block is dealt into parts by a hash, and every two parts form a block, so
    all members still meet and no block grows with the bucket.
    """
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"), F.sum(F.xxhash64("node") % (1 << 40)).alias("who")
    )
    kept = buckets.filter("n > 1").groupBy("n", "shingles", "who").agg(F.min("bucket").alias("bucket"))
    parts = F.ceil(F.greatest(F.col("n") * 2 / BLOCK_DOCUMENTS, F.col("shingles") * 2 / BLOCK_SHINGLES)).cast("int")
    kept = kept.select("bucket", "n", F.when((F.col("n") <= BLOCK_DOCUMENTS) & (F.col("shingles") <= BLOCK_SHINGLES), 1).otherwise(parts).alias("parts")).checkpoint()
    part = F.pmod(F.xxhash64("node", F.lit(7)), F.col("parts")).cast("int")
    dealt = join_counted(members, kept, "bucket").select("bucket", "node", "parts", part.alias("part"))
    other: Column = F.explode(F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: x != F.col("part"))))
    met = dealt.select("bucket", "node", "part", other.alias("other"))
    return met.select(F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("block"), "node")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, similarity_percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per document with the group of near-duplicates that it belongs to.

    Returns `id_column`, `n_shingles` (size of its shingle set), `component_id`
    (the smallest id that links reach, its own included) and `kept` (whether it
    is that document). Two documents are linked if their sets' intersection is
    at least `similarity_percent` of the union. NULL, empty and white-space
    texts have an empty set and form a group of their own each. Repeated rows
    each get a row. A NULL id never names a group; a group of such rows alone has a NULL
    `component_id` and keeps none. Other columns are ignored.

    Documents with equal sets are one node from the start, so exact copies cost
    nothing later on.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = f"id {docs.schema['id'].dataType.simpleString()}, n_shingles long, node long, bands array<long>"
    described = docs.mapInArrow(_described(shingle_words), schema).checkpoint()

    nodes = described.filter("node is not null").groupBy("node").agg(
        F.min("id").alias("first_id"), F.max("n_shingles").alias("n_shingles"), F.max("bands").alias("bands"), F.count("*").alias("n")
    ).checkpoint()
    members = nodes.select(F.explode("bands").alias("bucket"), "node", "n_shingles")
    blocks = _blocks(members).checkpoint()

    wanted = blocks.select("node").distinct().join(nodes, "node").select("first_id")
    texts = docs.join(wanted, F.col("id").eqNullSafe(F.col("first_id")), "left_semi").select("text")
    sets = texts.mapInArrow(_sets(shingle_words), "node long, shingles binary").dropDuplicates(["node"])
    gathered = blocks.join(sets, "node").repartition("block").sortWithinPartitions("block")
    links = gathered.mapInArrow(_linked(similarity_percent), "a long, b long")

    named = smallest_ids(nodes, links).join(nodes.select("node", "n"), "node").checkpoint()
    rows = described.select("id", "n_shingles", "node")
    result = join_counted(rows.filter("node is not null"), named, "node").unionByName(
        rows.filter("node is null").withColumn("component_id", F.lit(None).cast(rows.schema["id"].dataType))
    )
    component = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return result.select(
        F.col("id").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(False)).alias("kept"),
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicates among all documents, by shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle_words=4)
