"""Near-duplicate groups of embedding vectors by spherical k-means cells.

Centres are fitted on a bounded sample, and every vector belongs to the cell of
its nearest centre. A vector near a border also visits the cells across it: two
unit vectors within `angle` of each other can only be parted by a border that is
no further than sin(angle) from both, so no linked pair is lost.

Vectors without clusters visit nearly all cells. So that the rows sent do not grow
with the number of cells, neighbouring cells form a few parts, and a vector is sent
once per pair of parts, as 16-bit components. These decide all pairs but those very
close to the limit, whose cosine is computed from the whole vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.llm.graph import smallest_ids, spanning_links
from leadlake.operators.components import join_counted

#: Centres are fitted on so many vectors, or fewer if these take more than so many bytes.
SAMPLE_VECTORS, SAMPLE_BYTES = 20_000, 64 << 20
CELL_VECTORS, MOST_CELLS = 8192, 4096
#: Vectors are dealt to so many parts, or more if a part takes more than so many bytes. Each vector is sent once per part at most.
PARTS, BLOCK_BYTES = 4, 64 << 20
MOST_TASKS = 20_000
#: Vectors of so many visitors are multiplied with so many others at once.
TILE, WIDE = 1024, 4096
#: Components are sent as whole numbers up to this one.
SCALE = 32767
#: The ends of so many pairs are small enough for a broadcast.
FEW_PAIRS = 1_000_000


def unit_vectors(vectors: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors at length 1 in double precision, and which of them are usable.

    Not usable: NULL, zero, and vectors with a NULL or non-finite component.
    Shorter vectors are padded with zeros.
    """
    usable = np.zeros(len(vectors), bool)
    units = np.zeros((len(vectors), dimensions))
    for i, vector in enumerate(vectors):
        values = vector.values
        if values is not None and len(values) and not values.null_count:
            row = values.to_numpy(zero_copy_only=False).astype(float)
            largest = np.abs(row).max()
            if np.isfinite(largest) and largest > 0:
                units[i, : len(row)] = row / largest
                usable[i] = True
    units[usable] /= np.linalg.norm(units[usable], axis=1, keepdims=True)
    return units, usable


def fit_centres(units: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means: centres are mean directions of the vectors nearest to them."""
    centres = units[np.random.default_rng(5).choice(len(units), min(cells, len(units)), replace=False)]
    for _ in range(rounds):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 1e-9, sums / np.maximum(lengths, 1e-9), centres)
    return centres


def _margin(dimensions: int) -> float:
    """How far the product of two codes can be from the cosine of their vectors."""
    return 1.01 * np.sqrt(dimensions) / SCALE + dimensions * 1e-7


def _binary(codes: np.ndarray) -> pa.Array:
    offsets = np.arange(len(codes) + 1, dtype=np.int64) * codes.shape[1] * 2
    return pa.Array.from_buffers(pa.large_binary(), len(codes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(codes))]).cast(pa.binary())


def _decoded(column: pa.Array, dimensions: int) -> np.ndarray:
    """Unit vectors in single precision, read from their codes."""
    codes = np.frombuffer(b"".join(column.to_pylist()), np.int16)
    return codes.reshape(-1, dimensions).astype(np.float32) / np.float32(SCALE)


def _encoded(dimensions: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, usable = unit_vectors(batch.column("vector"), dimensions)
            codes = _binary(np.rint(units * SCALE).astype(np.int16))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("node"), pc.if_else(pa.array(usable), codes, None)], ["id", "node", "code"])

    return run


def _homes(centres: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            homes = (_decoded(batch.column("code"), centres.shape[1]) @ centres.T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(homes, pa.int32())], ["cell"])

    return run


class _Cells:
    """Which cells a vector has to be compared with, beside its own."""

    def __init__(self, centres: np.ndarray, cosine: float):
        self.centres, self.reach = centres, np.sqrt(max(0.0, 1 - cosine * cosine))
        self.slack = 4 * _margin(centres.shape[1])

    def visited(self, units: np.ndarray, home: np.ndarray) -> np.ndarray:
        near = units @ self.centres.T
        gap = np.sqrt(np.maximum(0, 2 - 2 * self.centres[home] @ self.centres.T)) + 1e-3
        return near[np.arange(len(units)), home][:, None] - near <= self.reach * gap + self.slack


def _dealt(cells: _Cells, starts: np.ndarray, parts: int):
    """Deal each vector to the blocks in which its part meets another one.

    Parts hold vectors of neighbouring cells and are about equally large. In the
    block of two parts, all vectors of the later one wait for those of the
    earlier one that visit one of its cells.
    """
    sizes, total = np.diff(starts), max(1, starts[-1])
    ends = np.minimum(parts - 1, np.stack([starts[:-1], np.maximum(starts[:-1], starts[1:] - 1)]) * parts // total)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TILE):
                rows = batch.slice(start, TILE)
                units = _decoded(rows.column("code"), cells.centres.shape[1])
                home = (units @ cells.centres.T).argmax(axis=1)
                within = (rows.column("node").to_numpy().astype(np.uint64) >> np.uint64(11)) / 2.0**53
                part = np.minimum(((starts[home] + np.floor(within * sizes[home])) * parts // total).astype(np.int64), parts - 1)
                part = np.clip(part, ends[0][home], ends[1][home])
                visited = cells.visited(units, home)
                meets = np.zeros((len(units), parts), bool)
                for other in range(parts):
                    meets[:, other] = (other <= part) | visited[:, (ends[0] <= other) & (other <= ends[1])].any(axis=1)
                taken, other = np.nonzero(meets)
                own = part[taken]
                first, second = np.minimum(own, other), np.maximum(own, other)
                block = second * (second + 1) // 2 + first
                kept = pa.array(taken)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block, pa.int32()), pa.array(own == second), pa.array(home[taken], pa.int32()), *(rows.column(c).take(kept) for c in ("node", "copies", "code"))],
                    ["block", "waits", "cell", "node", "copies", "code"],
                )

    return run


def _compared(cells: _Cells, cosine: float):
    dimensions = cells.centres.shape[1]
    margin = _margin(dimensions)

    def links(rows: pa.Table) -> list[np.ndarray]:
        waits, cell = rows["waits"].to_numpy(), rows["cell"].to_numpy()
        order = np.lexsort((cell, waits))
        waits, cell = waits[order], cell[order]
        nodes, copies = (rows[c].to_numpy()[order] for c in ("node", "copies"))
        units = _decoded(rows["code"], dimensions)[order]
        # In the block of a part with itself, every vector both visits and waits.
        visitors_end = len(units) if waits.all() else int(np.count_nonzero(~waits))
        waiting = 0 if waits.all() else visitors_end
        bounds = [waiting, *(np.flatnonzero(np.diff(cell[waiting:])) + 1 + waiting).tolist(), len(units)]
        counts = np.zeros(len(units), np.int64)
        a, b, doubtful = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros((2, 0), np.int64)]
        for i in range(0, visitors_end, TILE):
            tile = slice(i, min(i + TILE, visitors_end))
            visited = cells.visited(units[tile], cell[tile])
            for start, end in zip(bounds, bounds[1:], strict=False):
                if end <= start or (not waiting and end <= i):
                    continue
                coming = np.flatnonzero(visited[:, cell[start]]) + i
                for j in range(start, end if len(coming) else start, WIDE):
                    near = units[coming] @ units[j : min(j + WIDE, end)].T
                    hits = np.flatnonzero(near.ravel() >= cosine - margin)
                    value = near.ravel()[hits]
                    first, second = np.divmod(hits, near.shape[1])
                    first, second = coming[first], second + j
                    if not waiting:
                        once = first < second
                        first, second, value = first[once], second[once], value[once]
                    if not len(first):
                        continue
                    sure = value >= cosine + margin
                    doubtful.append(np.stack([first[~sure], second[~sure]]))
                    first, second = first[sure], second[sure]
                    np.add.at(counts, first, copies[second])
                    np.add.at(counts, second, copies[first])
                    ends, again = np.unique(np.concatenate([first, second]), return_inverse=True)
                    members, roots = spanning_links(again[: len(first)], again[len(first) :], len(ends))
                    a.append(ends[members])
                    b.append(ends[roots])
        a, b = spanning_links(np.concatenate(a), np.concatenate(b), len(units))
        (c, d), some = np.concatenate(doubtful, axis=1), np.flatnonzero(counts)
        none = np.zeros(len(a) + len(some), np.int64)
        return [
            np.concatenate([nodes[a], nodes[some], nodes[c]]),
            np.concatenate([nodes[b], nodes[some], nodes[d]]),
            np.concatenate([none[: len(a)], counts[some], copies[d]]),
            np.concatenate([none, copies[c]]),
        ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x) for x in links(pa.Table.from_batches(rows))], ["a", "b", "n", "m"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            blocks = batch.column("block").to_numpy()
            starts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
            for start, end in zip(starts, starts[1:], strict=False):
                if held and held[0].column("block")[0].as_py() != blocks[start]:
                    yield result(held)
                    held = []
                held.append(batch.slice(start, end - start))
        if held:
            yield result(held)

    return run


def _confirmed(dimensions: int, cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (unit_vectors(batch.column(c), dimensions)[0] for c in ("vector_a", "vector_b"))
            kept = pa.array(np.flatnonzero(np.einsum("ij,ij->i", one, other) >= cosine))
            yield pa.RecordBatch.from_arrays([batch.column(c).take(kept) for c in ("a", "b", "n", "m")], ["a", "b", "n", "m"])

    return run


def _settled(found: DataFrame, rows: DataFrame, dimensions: int, cosine: float) -> DataFrame:
    """Links and counts, with pairs too close to the limit for codes decided by their whole vectors."""
    sure, doubtful = found.filter("m = 0").drop("m"), found.filter("m > 0")
    pairs = doubtful.count()
    if not pairs:
        return sure
    ends = doubtful.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    ends = F.broadcast(ends) if pairs <= FEW_PAIRS else ends
    whole = rows.join(ends, "node", "left_semi").groupBy("node").agg(F.first("vector").alias("vector"))
    for end in ("a", "b"):
        doubtful = doubtful.join(whole.select(F.col("node").alias(end), F.col("vector").alias(f"vector_{end}")), end)
    kept = doubtful.mapInArrow(_confirmed(dimensions, cosine), "a long, b long, n long, m long").checkpoint()
    counts = [kept.select(F.col(end).alias("a"), F.col(end).alias("b"), F.col(n).alias("n")) for end, n in (("a", "n"), ("b", "m"))]
    return sure.unionByName(kept.select("a", "b", F.lit(0).cast("long").alias("n"))).unionByName(counts[0]).unionByName(counts[1])


def similar_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """One row per vector with the group of near-duplicates that it belongs to.

    Returns `id_column`, `n_links` (how many other vectors have a cosine of at
    least `cosine` with it), `component_id` (the smallest id that links reach,
    its own included) and `kept` (whether it is that vector).

    NULL and zero vectors, and those with a NULL or non-finite component, link
    with nothing. Shorter vectors count as padded with zeros. Repeated rows each
    get a row and link with each other. A NULL id never names a group. Other
    columns are ignored. Equal vectors are one node from the start.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    rows = rows.withColumn("node", F.xxhash64("vector"))
    dimensions = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 0)
    encoded = rows.filter(F.size("vector") > 0).select("id", "node", "vector").mapInArrow(_encoded(dimensions), f"id {rows.schema['id'].dataType.simpleString()}, node long, code binary")
    nodes = encoded.groupBy("node").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("code").alias("code")).checkpoint()
    units = nodes.filter("code is not null").select("node", "copies", "code")

    total = units.count()
    sample = min(SAMPLE_VECTORS, SAMPLE_BYTES // (8 * dimensions))
    fitted = units.orderBy(F.xxhash64("node")).limit(sample).select("code").toArrow()
    count = min(MOST_CELLS, 1 + total // CELL_VECTORS)
    centres = fit_centres(_decoded(fitted["code"], dimensions), count) if total else np.eye(1, dimensions, dtype=np.float32)

    # One row per cell at most.
    sizes = dict(units.select("code").mapInArrow(_homes(centres), "cell int").groupBy("cell").count().collect())
    starts = np.cumsum([0, *(sizes.get(i, 0) for i in range(len(centres)))])
    parts = max(min(PARTS, 1 + total // CELL_VECTORS), -(-total * (2 * dimensions + 24) // BLOCK_BYTES), 1)
    cells, blocks = _Cells(centres, cosine), parts * (parts + 1) // 2
    dealt = units.mapInArrow(_dealt(cells, starts, parts), "block int, waits boolean, cell int, node long, copies long, code binary")
    dealt = dealt.repartitionById(min(blocks, MOST_TASKS), F.col("block") % min(blocks, MOST_TASKS)).sortWithinPartitions("block")
    found = dealt.mapInArrow(_compared(cells, cosine), "a long, b long, n long, m long").checkpoint()
    found = _settled(found, rows, dimensions, cosine)

    counts = found.filter("n > 0").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    known = nodes.filter("code is not null").select("node", "copies", "first_id")
    groups = smallest_ids(known, found.filter("a <> b").select("a", "b")).join(known.select("node", "copies"), "node").join(counts, "node", "left")
    every = nodes.select("node", F.col("copies").alias("n")).join(groups.withColumnRenamed("n", "near"), "node", "left").checkpoint()
    present = F.coalesce(F.size("vector") > 0, F.lit(False))
    absent = rows.filter(~present).select("id", "node", *(F.lit(None).cast(every.schema[c].dataType).alias(c) for c in every.columns if c not in ("node", "n")))
    result = join_counted(rows.filter(present).select("id", "node"), every, "node").unionByName(absent)
    component = F.when(F.col("copies").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return result.select(
        F.col("id").alias(id_column),
        F.coalesce(F.coalesce("near", F.lit(0)) + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(False)).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicates among all embeddings."""
    return similar_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
