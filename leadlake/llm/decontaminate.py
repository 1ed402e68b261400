"""Find benchmark passages inside documents by winnowed fingerprints.

A window is `WINDOW_WORDS` consecutive words of a benchmark item; an item with
fewer words is one window. In every run of `WINDOW_WORDS` words, winnowing keeps
the smallest hash of `GRAM_WORDS` consecutive words. Equal runs keep equal
fingerprints, so a document that shares a whole window also shares its
fingerprint: nothing of that length can be missed. The fingerprints of both sides
are joined. Each hit is then extended to the runs of words that chose it, and those
that are windows of the benchmark are confirmed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.llm.text_hash import ALPHANUMERIC_WORDS, text_slices, window_hashes, word_hashes

WINDOW_WORDS, GRAM_WORDS = 13, 7
#: Fingerprints of the benchmark are first looked up in a bitmap of this fixed size.
BITMAP_BITS = 1 << 24
#: A document is contaminated if one word in so many lies in a benchmark window.
ONE_WORD_IN = 20


def winnowed(hashes: np.ndarray) -> np.ndarray:
    """For each run of `WINDOW_WORDS` words, the smallest gram hash in it."""
    grams = window_hashes(hashes, GRAM_WORDS)
    n = len(hashes) - WINDOW_WORDS + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    least = grams[:n].copy()
    for i in range(1, WINDOW_WORDS - GRAM_WORDS + 1):
        np.minimum(least, grams[i : i + n], out=least)
    return least


def _whole_windows(bounds: np.ndarray, words: int, n: int) -> np.ndarray:
    """Which of the first `n` window starts keep all their words within one row."""
    whole = np.ones(n, bool)
    for end in bounds[1:]:
        whole[max(0, end - words + 1) : end] = False
    return whole


def _benchmark_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items, lengths, windows, prints = [], [], [], []
        ids = batch.column("item_id")
        for row, end, raw, offsets in text_slices(batch.column("text")):
            hashes, bounds = word_hashes(raw, offsets, ALPHANUMERIC_WORDS)
            for i in range(end - row):
                own = hashes[bounds[i] : bounds[i + 1]]
                length = min(len(own), WINDOW_WORDS)
                if length:
                    found = window_hashes(own, length)
                    items += [row + i] * len(found)
                    lengths += [length] * len(found)
                    windows.append(found)
                    prints.append(winnowed(own) if length == WINDOW_WORDS else found)
        columns = [np.concatenate([np.zeros(0, np.uint64), *x]).view(np.int64) for x in (windows, prints)]
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array(items, pa.int64())), pa.array(lengths, pa.int32()), *map(pa.array, columns)],
            ["item_id", "words", "window", "fingerprint"],
        )


def _bitmap(windows: DataFrame) -> np.ndarray:
    """The benchmark's fingerprints as bits; its size does not depend on the benchmark."""
    bit = F.pmod("fingerprint", F.lit(BITMAP_BITS)).cast("int")
    rows = windows.groupBy(F.shiftright(bit, 3).alias("at")).agg(F.bit_or(F.pow(F.lit(2), bit % 8).cast("int")).alias("bits"))
    bits = np.zeros(BITMAP_BITS // 8, np.uint8)
    found = rows.toPandas()
    bits[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return bits


def _hits(bitmap: np.ndarray, short_lengths: list[int]):
    def present(hashes: np.ndarray) -> np.ndarray:
        at = (hashes % np.uint64(BITMAP_BITS)).astype(np.int64)
        return (bitmap[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = []
            found: dict[str, list[np.ndarray]] = {name: [] for name in ("row", "fingerprint", "start", "words", "runs", "windows")}
            for row, end, raw, offsets in text_slices(batch.column("text")):
                hashes, bounds = word_hashes(raw, offsets, ALPHANUMERIC_WORDS)
                counts.append(np.diff(bounds))
                for length in (WINDOW_WORDS, *short_lengths):
                    windows = window_hashes(hashes, length)
                    prints = winnowed(hashes) if length == WINDOW_WORDS else windows
                    starts = np.flatnonzero(present(prints) & _whole_windows(bounds, length, len(prints)))
                    if not len(starts):
                        continue
                    rows = np.searchsorted(bounds, starts, "right") - 1
                    chosen = prints[starts]
                    # Neighbouring runs of a text that chose the same fingerprint are one hit.
                    new = np.ones(len(starts), bool)
                    new[1:] = (np.diff(starts) != 1) | (np.diff(rows) != 0) | (chosen[1:] != chosen[:-1])
                    heads = np.flatnonzero(new)
                    found["row"].append(rows[heads] + row)
                    found["fingerprint"].append(chosen[heads].view(np.int64))
                    found["start"].append(starts[heads] - bounds[rows[heads]])
                    found["words"].append(np.full(len(heads), length))
                    found["runs"].append(np.diff(heads, append=len(starts)))
                    found["windows"].append(windows[starts].view(np.int64))
            joined = {k: np.concatenate([np.zeros(0, np.int64), *v]) for k, v in found.items()}
            runs = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(joined["runs"])]), pa.int32()), pa.array(joined["windows"]))
            hits = pa.StructArray.from_arrays(
                [pa.array(joined["fingerprint"]), pa.array(joined["start"], pa.int32()), pa.array(joined["words"], pa.int32()), runs],
                ["fingerprint", "start", "words", "windows"],
            ).take(pa.array(np.argsort(joined["row"], kind="stable")))
            ends = np.concatenate([[0], np.cumsum(np.bincount(joined["row"], minlength=len(batch)))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("same"), pa.array(np.concatenate([np.zeros(0, np.int64), *counts])), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), hits)],
                ["id", "same", "n_words", "hits"],
            )

    return run


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with the benchmark windows that occur in it.

    Returns `id_column`, `n_words`, `n_hit` (words inside any occurrence of a
    window), `items` (sorted ids of the items with occurring windows) and
    `contaminated` (whether at least one word in 20 is hit). Words are runs of
    letters and digits, whatever their case, and of all non-ASCII characters.

    NULL and wordless texts have no words and are never contaminated. Repeated
    rows each get a row. Benchmark rows without words are ignored; an item
    without an id counts for `n_hit` but is not listed. A very long text is searched
    whole. Other columns are ignored.
    """
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text"))
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, words int, window long, fingerprint long"
    windows = items.mapInArrow(_benchmark_windows, schema).groupBy("fingerprint", "words", "window")
    windows = windows.agg(F.array_sort(F.collect_set("item_id")).alias("items")).checkpoint()
    short = [r[0] for r in windows.filter(F.col("words") < WINDOW_WORDS).select("words").distinct().collect()]

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    texts = texts.withColumn("same", F.xxhash64("id", "text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, same long, n_words long, hits array<struct<fingerprint:long,start:int,words:int,windows:array<long>>>"
    described = texts.mapInArrow(_hits(_bitmap(windows), sorted(short)), schema).checkpoint()

    hits = described.filter(F.size("hits") > 0).select("same", F.inline("hits"))
    met = hits.join(windows.select("fingerprint", "words").distinct(), ["fingerprint", "words"])
    extended = met.select("same", "fingerprint", "words", "start", F.posexplode("windows").alias("further", "window"))
    confirmed = extended.join(windows, ["fingerprint", "words", "window"])
    # Windows of one passage mostly come from the same items, so equal lists are kept once.
    spans = confirmed.groupBy("same").agg(
        F.array_sort(F.collect_set(F.struct((F.col("start") + F.col("further")).alias("start"), "words"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda done, span: F.struct(
            F.greatest(done["end"], span["start"] + span["words"]).alias("end"),
            (done["n"] + F.greatest(F.lit(0), span["start"] + span["words"] - F.greatest(done["end"], span["start"]))).alias("n"),
        ),
        lambda done: done["n"].cast("long"),
    )
    spans = spans.select("same", covered.alias("n_hit"), "items")
    result = described.select("id", "same", "n_words").join(spans, "same", "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return result.select(
        F.col("id").alias(id_column),
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast(spans.schema["items"].dataType)).alias("items"),
        ((n_hit > 0) & (n_hit * ONE_WORD_IN >= F.col("n_words"))).alias("contaminated"),
    )


def document_benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark overlap of all documents, with the overlapping items as a count and a digest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = benchmark_overlap(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        "contaminated",
    )
