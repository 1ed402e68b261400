"""Ranked search of all documents by words, with a length-stratified index.

A term's impact on a document depends on how often it occurs there and on the
document's length, which enters through a small whole number, the normaliser.
Documents of equal normaliser form a stratum. The index holds each term's postings
by stratum and, within it, by occurrences, so an impact is computed once for all
documents that share both. The largest impacts bound what any document of a
stratum can score. A query visits the strata by falling bound and stops when no
further one can reach its results.

Every task indexes and searches the documents it reads, a bounded block at a time,
and only the best documents of each task are compared with those of others.
Queries are taken in blocks too, so neither side needs to fit into memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from leadlake.llm.text_hash import ALPHANUMERIC_WORDS, text_slices, word_hashes

#: Queries searched together hold about so many words; documents indexed together, so many postings.
QUERY_BLOCK_WORDS, INDEX_BLOCK_POSTINGS = 1 << 20, 1 << 22
#: The best documents of the tasks are merged in so many parts per query first.
MERGE_PARTS = 256
#: Stands for a NULL id inside the index, where it ranks behind all others of equal score.
_NO_ID = np.iinfo(np.int64).max

#: The query's result as DuckDB SQL over `documents` and `benchmark`.
BEST_DOCUMENTS_SQL = r"""
WITH terms AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), lengths AS (
    SELECT doc_id, count(*) AS n FROM terms GROUP BY doc_id
), normalised AS (
    SELECT doc_id, 75 + (25 * n * count(*) OVER ()) // (sum(n) OVER ())::BIGINT AS m, count(*) OVER () AS docs FROM lengths
), wanted AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), postings AS (
    SELECT term, doc_id, count(*) AS tf FROM terms WHERE term IN (SELECT term FROM wanted) GROUP BY ALL
), weighted AS (
    SELECT term, doc_id, tf, count(*) OVER (PARTITION BY term) AS df FROM postings
), impacts AS (
    SELECT term, doc_id,
           floor(1000 * ln((2 * docs + 2)::DOUBLE / (2 * df + 1)))::BIGINT * ((1000000000 * tf) // (1000 * tf + 12 * m)) AS impact
    FROM weighted JOIN normalised USING (doc_id)
), scores AS (
    SELECT item_id, doc_id, sum(impact)::BIGINT AS score FROM wanted JOIN impacts USING (term) GROUP BY ALL
)
SELECT item_id, row_number() OVER best AS rank, doc_id, score FROM scores WHERE score > 0
WINDOW best AS (PARTITION BY item_id ORDER BY score DESC, doc_id)
QUALIFY rank <= 20
"""


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of all spans, one span after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def impact(occurrences: np.ndarray, normaliser: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * occurrences // (1000 * occurrences + 12 * normaliser)


class StratifiedIndex:
    """Postings of a block of documents, ordered by term, stratum and occurrences.

    `postings` are (term, document, occurrences) arrays; documents are numbered by
    their place in `ids` and `normalisers`.
    """

    def __init__(self, ids: np.ndarray, normalisers: np.ndarray, postings: tuple[np.ndarray, np.ndarray, np.ndarray]):
        terms, docs, occurrences = postings
        strata, stratum = np.unique(normalisers, return_inverse=True)
        order = np.lexsort((occurrences, stratum[docs], terms))
        terms, occurrences, self._docs = terms[order], occurrences[order], docs[order]
        at = stratum[self._docs]
        self._ids, self._strata = ids, len(strata)
        # A run holds the postings of one term in one stratum with equal occurrences: one impact for all.
        new_cell = np.ones(len(terms), bool)
        new_cell[1:] = (terms[1:] != terms[:-1]) | (at[1:] != at[:-1])
        new_run = new_cell.copy()
        new_run[1:] |= occurrences[1:] != occurrences[:-1]
        runs = np.flatnonzero(new_run)
        self._run_start, self._run_length = runs, np.diff(runs, append=len(terms))
        self._run_impact = impact(occurrences[runs], strata[at[runs]])
        # A cell holds the runs of one term in one stratum; its last run has the largest impact.
        cells = np.flatnonzero(new_cell[runs])
        self._cell_run, self._cell_runs = cells, np.diff(cells, append=len(runs))
        self._cell_term, self._cell_stratum = terms[runs[cells]], at[runs[cells]]
        self._cell_bound = self._run_impact[cells + self._cell_runs - 1] if len(cells) else cells

    def best(self, terms: np.ndarray, weights: np.ndarray, top: int, known: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the `top` best documents among `known` ones and this block's."""
        first, end = np.searchsorted(self._cell_term, terms), np.searchsorted(self._cell_term, terms, "right")
        cells, weight = spans(first, end - first), np.repeat(weights, end - first)
        bounds = np.zeros(self._strata, np.int64)
        np.add.at(bounds, self._cell_stratum[cells], weight * self._cell_bound[cells])
        order = np.argsort(-bounds, kind="stable")
        place = np.empty(self._strata, np.int64)
        place[order] = np.arange(self._strata)
        at = place[self._cell_stratum[cells]]
        scores = np.zeros(len(self._ids), np.int64)
        visited, step = 0, 1
        while visited < self._strata:
            least = known[0][-1] if len(known[0]) == top else 1
            worth = int(np.searchsorted(-bounds[order], -least, "right"))
            if worth <= visited:
                break
            until = min(worth, visited + step)
            here = (at >= visited) & (at < until)
            runs = spans(self._cell_run[cells[here]], self._cell_runs[cells[here]])
            gain = np.repeat(weight[here], self._cell_runs[cells[here]]) * self._run_impact[runs]
            docs = self._docs[spans(self._run_start[runs], self._run_length[runs])]
            np.add.at(scores, docs, np.repeat(gain, self._run_length[runs]))
            known = _merged(known, scores, np.unique(docs), self._ids, top)
            visited, step = until, 2 * step
        return known


def _merged(known: tuple[np.ndarray, np.ndarray], scores: np.ndarray, docs: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The best of the known results and of the scored documents, equal scores by id."""
    docs = docs[scores[docs] >= (known[0][-1] if len(known[0]) == top else 1)]
    all_scores, all_ids = np.concatenate([known[0], scores[docs]]), np.concatenate([known[1], ids[docs]])
    order = np.lexsort((all_ids, -all_scores))[:top]
    return all_scores[order], all_ids[order]


def _postings(vocabulary: np.ndarray):
    """Each document's length, and its terms among `vocabulary` with their occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, raw, offsets in text_slices(batch.column("text")):
                hashes, bounds = word_hashes(raw, offsets, ALPHANUMERIC_WORDS)
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                wanted = vocabulary[at] == hashes
                row = np.repeat(np.arange(end - first), np.diff(bounds))[wanted]
                pairs, occurrences = np.unique(row * len(vocabulary) + at[wanted], return_counts=True)
                ends = pa.array(np.searchsorted(pairs, np.arange(end - first + 1) * len(vocabulary)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(first, end - first),
                        pa.array(np.diff(bounds).astype(np.int64)),
                        pa.ListArray.from_arrays(ends, pa.array((pairs % len(vocabulary)).astype(np.int32))),
                        pa.ListArray.from_arrays(ends, pa.array(occurrences.astype(np.int32))),
                    ],
                    ["id", "words", "terms", "occurrences"],
                )

    return run


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[StratifiedIndex]:
    held: list[pa.RecordBatch] = []

    def index() -> StratifiedIndex:
        table = pa.Table.from_batches(held).combine_chunks()
        terms, occurrences = (table.column(c).combine_chunks() for c in ("terms", "occurrences"))
        docs = np.repeat(np.arange(len(table)), terms.value_lengths().to_numpy(zero_copy_only=False))
        flat = (terms.flatten().to_numpy().astype(np.int64), docs, occurrences.flatten().to_numpy().astype(np.int64))
        return StratifiedIndex(table.column("id").to_numpy(), table.column("normaliser").to_numpy(), flat)

    postings = 0
    for batch in batches:
        for start in range(0, len(batch), 64):
            part = batch.slice(start, 64)
            held.append(part)
            postings += len(part.column("terms").flatten())
            if postings >= size:
                yield index()
                held.clear()
                postings = 0
    if held:
        yield index()


def _found(queries: list[tuple[int, np.ndarray, np.ndarray]], top: int, block_postings: int):
    """The best documents of a task for each (number, terms, weights) query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = (np.zeros(0, np.int64), np.zeros(0, np.int64))
        best = [nothing] * len(queries)
        for index in _blocks(batches, block_postings):
            best = [index.best(terms, weights, top, known) for (_, terms, weights), known in zip(queries, best, strict=True)]
        for (number, _, _), (scores, ids) in zip(queries, best, strict=True):
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), number)), pa.array(ids), pa.array(scores)], ["query", "id", "score"])

    return run


def _query_blocks(queries: DataFrame) -> Iterator[list[tuple[int, object, np.ndarray]]]:
    """Number the queries and cut them into blocks of bounded size: (number, id, word hashes)."""
    block: list[tuple[int, object, np.ndarray]] = []
    words = 0
    for number, row in enumerate(queries.toLocalIterator()):
        for _, _, raw, offsets in text_slices(pa.array([row["text"]], pa.string())):
            hashes, _ = word_hashes(raw, offsets, ALPHANUMERIC_WORDS)
        block.append((number, row["id"], hashes))
        words += len(hashes) + 1
        if words >= QUERY_BLOCK_WORDS:
            yield block
            block, words = [], 0
    if block:
        yield block


def _search_block(texts: DataFrame, block: list[tuple[int, object, np.ndarray]], top: int, id_type, block_postings: int) -> DataFrame:
    """The best documents for one block of queries."""
    spark = texts.sparkSession
    vocabulary = np.unique(np.concatenate([hashes for _, _, hashes in block]))
    found = "query long, id long, score long"
    names = spark.createDataFrame(pa.table({"query": pa.array([n for n, _, _ in block], pa.int64()), "query_id": pa.array([i for _, i, _ in block], to_arrow_type(id_type))}))
    if not len(vocabulary):
        return names.join(spark.createDataFrame([], found), "query")
    documents = texts.mapInArrow(_postings(vocabulary), "id long, words long, terms array<int>, occurrences array<int>").checkpoint()
    counted = documents.agg(F.count_if(F.col("words") > 0).alias("documents"), F.coalesce(F.sum("words"), F.lit(0)).alias("words")).first()
    frequency = np.zeros(len(vocabulary), np.int64)
    # At most one row per term of the block.
    for term, holders in documents.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = holders
    weights = np.array([math.floor(1000 * math.log((2 * counted["documents"] + 2) / (2 * int(df) + 1))) for df in frequency])
    asked = []
    for number, _, hashes in block:
        terms, repeats = np.unique(np.searchsorted(vocabulary, hashes), return_counts=True)
        asked.append((number, terms, weights[terms] * repeats))
    longer = F.expr(f"75 + (25 * cast(words AS decimal(20, 0)) * {counted['documents']}) div {max(counted['words'], 1)}")
    indexed = documents.filter("words > 0").select("id", longer.cast("long").alias("normaliser"), "terms", "occurrences")
    return names.join(indexed.mapInArrow(_found(asked, top, block_postings), found), "query")


def _best(rows: DataFrame, top: int, *groups: str) -> DataFrame:
    ranked = Window.partitionBy(*groups).orderBy(F.col("score").desc(), "id")
    return rows.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= top)


def best_documents(
    docs: DataFrame,
    queries: DataFrame,
    top: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_id_column: str = "item_id",
    query_text_column: str = "text",
    block_postings: int = INDEX_BLOCK_POSTINGS,
) -> DataFrame:
    """The `top` documents with the highest score above 0 for each query, all of them if fewer.

    Terms are runs of digits, ASCII letters in any case, and non-ASCII characters.
    A query's score adds up, for each of its terms, repeats included, the term's
    weight (rare terms weigh more) times its impact on the document. Returns
    `query_id_column`, `rank` (from 1), `id_column` (a whole number) and `score`;
    equal scores are ranked by ascending id.

    Texts that are NULL or hold no term are found by no query and count nowhere.
    Every row is a document or a query of its own, also with a repeated or NULL id;
    a NULL id ranks behind equal scores. Very long texts are indexed whole. Terms are
    compared by 64-bit hashes. Without documents or queries the result is empty.
    Other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(int(_NO_ID))).alias("id"), F.col(text_column).cast("string").alias("text"))
    asked = queries.select(F.col(query_id_column).alias("id"), F.col(query_text_column).cast("string").alias("text"))
    id_type = asked.schema["id"].dataType
    blocks = [_search_block(texts, block, top, id_type, block_postings) for block in _query_blocks(asked)]
    if not blocks:
        blocks = [asked.limit(0).select(F.lit(0).cast("long").alias("query"), F.col("id").alias("query_id"), *(F.lit(0).cast("long").alias(c) for c in ("id", "score")))]
    found = reduce(DataFrame.unionByName, blocks).withColumn("part", F.spark_partition_id() % MERGE_PARTS)
    best = _best(_best(found, top, "query", "part"), top, "query")
    return best.select(F.col("query_id").alias(query_id_column), "rank", F.nullif("id", F.lit(int(_NO_ID))).alias(id_column), "score")


def best_documents_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return best_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
