"""Document quality from its own text and from the site that it comes from.

A classifier reads the text: what kinds of characters it has, how it repeats itself,
and which words and word pairs are more common in good texts. Its estimates are then pooled by host, and by path
within a host, in a hierarchy: a path is shrunk toward its host and a host
toward the whole corpus, the more the fewer documents it has. How much is
learned from the data (empirical Bayes): if sites differ little from what chance
gives, their level hardly counts. The document's odds are finally shifted by what
is known about the others of its site.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.llm.fitting import fit_logistic, held_out, sampled
from leadlake.llm.text_hash import ALPHANUMERIC_WORDS, WHITE_SPACE_WORDS, text_slices, window_hashes, word_hashes

#: The classifier learns from at most so many labelled documents.
TRAINING_DOCUMENTS = 40_000
_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"-?()", b"!", b"|", b"*#$%&@^~=+<>{}[]\\_/", b"\n"]
_OF_KIND = np.full(256, len(_KINDS), np.int64)
for _number, _kind in enumerate(_KINDS):
    _OF_KIND[np.frombuffer(_kind, np.uint8)] = _number
FEATURES = 2 * len(_KINDS) + 6
#: Words and word pairs are counted by a hash of so many values.
WORD_BUCKETS = 1 << 17
#: A word says as much as this many texts of average quality would take back.
WORD_DOUBT = 4.0


def text_features(texts: pa.Array) -> np.ndarray:
    """Numbers that tell prose from junk: shares of kinds of characters, repetition, word and text lengths."""
    found = np.zeros((len(texts), FEATURES))
    kinds = len(_KINDS)
    for row, end, raw, offsets in text_slices(texts):
        hashes, bounds = word_hashes(raw, offsets, WHITE_SPACE_WORDS)
        size, words = np.diff(offsets), np.diff(bounds)
        place = np.repeat(np.arange(end - row), size) * (kinds + 1)
        counts = np.bincount(place + _OF_KIND[raw], minlength=(end - row) * (kinds + 1)).reshape(-1, kinds + 1)
        shares = counts[:, :kinds] / np.maximum(1, words)[:, None]
        again = np.concatenate([[0], np.cumsum(hashes[1:] == hashes[:-1]), [0]])
        distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(bounds, bounds[1:], strict=False)])
        found[row:end, :kinds] = np.minimum(shares, 5)
        found[row:end, kinds : 2 * kinds] = np.sqrt(np.minimum(shares, 5))
        found[row:end, 2 * kinds] = np.log1p(words)
        found[row:end, 2 * kinds + 1] = np.minimum(size / np.maximum(1, words), 50) / 10
        repeated = np.where(words > 1, again[np.maximum(bounds[1:] - 1, bounds[:-1])] - again[bounds[:-1]], 0) / np.maximum(1, words)
        found[row:end, 2 * kinds + 2] = repeated
        found[row:end, 2 * kinds + 3] = np.sqrt(repeated)
        found[row:end, 2 * kinds + 4] = np.log1p(words) - np.log1p(distinct)
        found[row:end, 2 * kinds + 5] = words == 0
    return found


def word_buckets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, rows, buckets) of the distinct words and word pairs of each text, a slice at a time; rows count from the first."""
    for row, end, raw, offsets in text_slices(texts):
        hashes, bounds = word_hashes(raw, offsets, ALPHANUMERIC_WORDS)
        owner = np.repeat(np.arange(end - row), np.diff(bounds))
        pairs = window_hashes(hashes, 2)
        together = owner[1:] == owner[:-1]
        owners = np.concatenate([owner, owner[1:][together]])
        found = np.unique(owners * WORD_BUCKETS + (np.concatenate([hashes, pairs[together]]) % np.uint64(WORD_BUCKETS)).astype(np.int64))
        yield row, found // WORD_BUCKETS, found % WORD_BUCKETS


def word_evidence(texts: pa.Array, leanings: np.ndarray) -> np.ndarray:
    """How far the words of each text lean towards good texts: on average, and added up against chance."""
    found = np.zeros((len(texts), 2))
    for row, rows, buckets in word_buckets(texts):
        if len(rows):
            sums, sizes = np.bincount(rows, leanings[buckets]), np.maximum(1, np.bincount(rows))
            found[row : row + len(sums)] = np.column_stack([sums / sizes, np.clip(sums / np.sqrt(sizes), -20, 20) / 4])
    return found


def word_leanings(good: np.ndarray, bad: np.ndarray, good_texts: int, bad_texts: int) -> np.ndarray:
    """Log-odds that a text with a word is good, against those of any text; 0 for unknown words."""
    if not good_texts or not bad_texts:
        return np.zeros(len(good))
    share = good_texts / (good_texts + bad_texts)
    return np.log(good + WORD_DOUBT * share) - np.log(bad + WORD_DOUBT * (1 - share)) - np.log(good_texts / bad_texts)


class QualityModel(NamedTuple):
    """Weights of the features and the intercept, and the leaning of each word bucket."""

    weights: np.ndarray
    leanings: np.ndarray

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        """How much likelier each whole text is good than not."""
        features = np.column_stack([text_features(texts), word_evidence(texts, self.leanings)])
        return np.clip(features @ self.weights[:-1] + self.weights[-1], -12, 12)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each half and label hold each word; bucket -1 counts all texts."""
    for batch in batches:
        group = batch.column("half").to_numpy() * 2 + batch.column("label").to_numpy()
        keys = [group * (WORD_BUCKETS + 1)]
        keys += [group[row + rows] * (WORD_BUCKETS + 1) + buckets + 1 for row, rows, buckets in word_buckets(batch.column("text"))]
        key, texts = np.unique(np.concatenate(keys).astype(np.int64), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(texts.astype(np.int64))], ["key", "texts"])


def _labelled(leanings: tuple[np.ndarray, np.ndarray]):
    """Labels and features; the words of one half are judged by the other, so that no text confirms itself."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, half = batch.column("text"), batch.column("half").to_numpy()
            words = np.where(half[:, None] == 0, word_evidence(texts, leanings[1]), word_evidence(texts, leanings[0]))
            features = np.column_stack([text_features(texts), words])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(features) + 1) * features.shape[1], pa.int32()), pa.array(features.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("label"), lists], ["label", "features"])

    return run


def fit_quality(docs: DataFrame, labels: DataFrame, text_column: str = "text") -> QualityModel:
    """A classifier for good texts.

    `labels` has `doc_id` and `quality` (0 or 1); other values, NULLs and
    repeated ids are left out, and at most `TRAINING_DOCUMENTS` are used. Without
    any, all texts are as likely good as not.
    """
    usable = labels.filter("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("label"))
    chosen = F.broadcast(sampled(usable, "doc_id", TRAINING_DOCUMENTS))
    texts = docs.select("doc_id", F.col(text_column).cast("string").alias("text"))
    half = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(2)).cast("int")
    training = texts.join(chosen, "doc_id").select("label", half.alias("half"), "text")
    # At most one row per half, label and bucket.
    counted = training.mapInArrow(_counted, "key long, texts long").groupBy("key").agg(F.sum("texts").alias("texts")).toArrow()
    counts = np.zeros(4 * (WORD_BUCKETS + 1))
    counts[counted["key"].to_numpy()] = counted["texts"].to_numpy()
    counts = counts.reshape(2, 2, WORD_BUCKETS + 1)
    leanings = [word_leanings(c[1, 1:], c[0, 1:], c[1, 0], c[0, 0]).astype(np.float32) for c in (counts[0], counts[1], counts.sum(axis=0))]
    rows = training.mapInArrow(_labelled((leanings[0], leanings[1])), "label int, features array<double>").toArrow()
    if not len(rows):
        return QualityModel(np.zeros(FEATURES + 3), leanings[2])
    features = rows["features"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES + 2)
    return QualityModel(fit_logistic(features, rows["label"].to_numpy().astype(float)), leanings[2])


def _own_evidence(model: QualityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = pa.array(model.log_odds(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "host", "path")), odds], ["id", "host", "path", "odds"])

    return run


def _log_odds(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-5)), F.lit(1 - 1e-5))
    return F.log(p / (1 - p))


def _prior_weight(groups: DataFrame, above: str) -> float:
    """How many documents the level above counts for, from the spread within and between groups.

    `groups` has `n`, `s` and `ss` (count, sum and sum of squares) and `above`, the mean of the level above.
    """
    row = groups.agg(
        F.sum("n").alias("n"),
        F.count("*").alias("groups"),
        F.sum(F.col("ss") - F.col("s") * F.col("s") / F.col("n")).alias("within"),
        F.sum(F.col("n") * F.pow(F.col("s") / F.col("n") - F.col(above), 2)).alias("between"),
        F.sum(F.col("n").cast("double") * F.col("n")).alias("squares"),
    ).first()
    if not row["n"] or row["n"] <= row["groups"]:
        return 1e6
    within = row["within"] / (row["n"] - row["groups"])
    spread = (row["between"] - row["groups"] * within) / row["n"]
    return float(min(1e6, max(1.0, within / spread))) if spread > 0 else 1e6


def score_quality(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text", site_column: str = "source") -> DataFrame:
    """Quality of every document, from its whole text and its site.

    `site_column` holds a URL or a plain name: its host is what stands before the
    first slash, without a scheme and a port and whatever its case, and its path is the first part after that.
    Returns `id_column`, `own_quality` (from the text alone), `site_quality` (what the
    site's other documents suggest) and `quality` (both together), all from 0 to 1.

    NULL texts count as empty, and very long ones are read whole. Documents without a site form one site. Repeated
    rows and rows without an id each get a row. Other columns are ignored.
    """
    site = F.regexp_replace(F.coalesce(F.col(site_column).cast("string"), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.lower(F.regexp_replace(F.substring_index(site, "/", 1), r":\d*$", "")).alias("host"),
        F.regexp_extract(site, r"^[^/]*/([^/?#]*)", 1).alias("path"),
        F.col(text_column).cast("string").alias("text"),
    )
    schema = f"id {rows.schema['id'].dataType.simpleString()}, host string, path string, odds double"
    scored = rows.mapInArrow(_own_evidence(model), schema).withColumn("p", 1 / (1 + F.exp(-F.col("odds")))).checkpoint()

    sums = [F.count("*").alias("n"), F.sum("p").alias("s"), F.sum(F.col("p") * F.col("p")).alias("ss")]
    paths = scored.groupBy("host", "path").agg(*sums).checkpoint()
    hosts = paths.groupBy("host").agg(*(F.sum(c).alias(c) for c in ("n", "s", "ss")))
    total = paths.agg(F.sum("s") / F.sum("n")).first()[0]
    mean = 0.5 if total is None else float(total)
    of_host = _prior_weight(hosts.withColumn("all", F.lit(mean)), "all")
    hosts = hosts.select("host", F.col("n").alias("host_n"), F.col("s").alias("host_s"), ((F.col("s") + of_host * mean) / (F.col("n") + of_host)).alias("host_mean"))
    sites = paths.join(hosts, "host")
    of_path = _prior_weight(sites, "host_mean")

    # What the others of the site suggest: the document itself is taken out of every level.
    known = scored.join(sites.drop("ss"), ["host", "path"])
    host_mean = (F.col("host_s") - F.col("p") + of_host * mean) / (F.col("host_n") - 1 + of_host)
    site_mean = (F.col("s") - F.col("p") + of_path * host_mean) / (F.col("n") - 1 + of_path)
    both = F.col("odds") + _log_odds(site_mean) - _log_odds(F.lit(mean))
    return known.select(F.col("id").alias(id_column), F.col("p").alias("own_quality"), site_mean.alias("site_quality"), (1 / (1 + F.exp(-both))).alias("quality"))


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labels that the classifier may learn from; every fifth document or so is held out."""
    return spark.read.parquet(f"{tables_dir}/labels.parquet").filter(~held_out("doc_id", 5, 0))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents, and whether each was held out from learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    scores = score_quality(docs, fit_quality(docs, training_labels(spark, tables_dir)))
    return scores.withColumn("held_out", held_out("doc_id", 5, 0))
