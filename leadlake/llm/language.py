"""Language identification by string kernels.

The kernel of two texts is the share of character n-grams, of `GRAMS` lengths at
once, that both have: presence counts, not frequency, scaled to 1 for equal
texts. Nyström landmarks, a few texts of each language, turn kernel values into
coordinates, in which one ridge regression per language tells it from the
rest. Whole texts are scored, many at a time, by matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlake.llm.fitting import held_out
from leadlake.llm.text_hash import mixed, text_slices

GRAMS = (1, 2, 3)
BUCKETS = 1 << 13
#: The model learns from at most so many texts of each language, and so many in all, dealt evenly to the languages.
TRAINING_TEXTS, ALL_TRAINING_TEXTS = 400, 20_000
#: Of more different values than this, which no column of languages has, the commonest are learned.
MOST_LANGUAGES = 4096
#: Short pieces of the training texts are learned too, so that short texts are known.
PIECE_CHARACTERS = (12, 40, 150)
#: A longer text is judged in pieces of so many characters, and each piece counts by its length.
SCORED_CHARACTERS = 1500
LANDMARKS = 256
#: So many texts are held as n-grams at a time.
SLICE_TEXTS = 1024
RIDGE = 1e-2


def gram_presence(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, presence of hashed n-grams, whether there is a letter), a slice at a time.

    Letters are lower-cased; all else counts as a space.
    """
    slices = ((row, min(row + SLICE_TEXTS, last)) for first, last, _, _ in text_slices(texts, 1 << 18) for row in range(first, last, SLICE_TEXTS))
    for row, end in slices:
        lowered = [(t or "").lower() for t in texts[row:end].to_pylist()]
        codes = np.frombuffer("".join(f" {t} " for t in lowered).encode("utf-32-le", "replace"), np.uint32)
        used, place = np.unique(codes, return_inverse=True)
        letter = np.array([chr(c).isalpha() for c in used])[place]
        codes = np.where(letter, codes, 32).astype(np.uint64)
        owner = np.repeat(np.arange(end - row), [len(t) + 2 for t in lowered])
        present = np.zeros((end - row, BUCKETS), np.float32)
        for n in GRAMS:
            size = len(codes) - n + 1
            gram = np.full(size, np.uint64(n))
            for i in range(n):
                gram = gram * np.uint64(1_000_003) + codes[i : i + size]
            useful = (owner[:size] == owner[n - 1 :]) & (letter[:size] | letter[n - 1 :])
            present[owner[:size][useful], (mixed(gram[useful]) % np.uint64(BUCKETS)).astype(np.int64)] = 1
        yield row, end, present, np.bincount(owner[letter], minlength=end - row) > 0


def kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Common n-grams of each row of `a` with each of `b`, scaled to 1 for equal sets."""
    sizes = np.outer(np.maximum(1, a.sum(axis=1)), np.maximum(1, b.sum(axis=1)))
    return (a @ b.T) / np.sqrt(sizes)


@dataclass
class LanguageModel:
    """A fitted model; `predict` takes whole texts."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and how clear that is; `und` and 0 without a letter."""
        names, scores = ["und"] * len(texts), np.zeros(len(texts))
        if not self.languages:
            return names, scores
        pieces, owner = [], []
        for i, text in enumerate(texts.to_pylist()):
            for at in range(0, len(text or ""), SCORED_CHARACTERS):
                pieces.append(text[at : at + SCORED_CHARACTERS])
                owner.append(i)
        values = np.zeros((len(texts), len(self.languages)))
        letters = np.zeros(len(texts))
        landmarks = self.landmarks.astype(np.float32)
        for row, end, present, lettered in gram_presence(pa.array(pieces, pa.large_string())):
            size = np.array([len(p) for p in pieces[row:end]]) * lettered
            found = kernel(present, landmarks) @ self.weights[:-1] + self.weights[-1]
            np.add.at(values, owner[row:end], found * size[:, None])
            np.add.at(letters, owner[row:end], size)
        values /= np.maximum(1, letters)[:, None]
        odds = np.exp(6 * (values - values.max(axis=1, keepdims=True)))
        some = np.flatnonzero(letters)
        scores[some] = 1 / odds[some].sum(axis=1)
        for i in some:
            names[i] = self.languages[values[i].argmax()]
        return names, scores


def _unpacked(bits: np.ndarray) -> np.ndarray:
    return np.unpackbits(bits, axis=1).astype(np.float32)


def fit_kernel_ridge(bits: np.ndarray, labels: np.ndarray, languages: list[str]) -> LanguageModel:
    """One-versus-rest kernel ridge regression on Nyström landmarks dealt evenly to the languages.

    The presence of n-grams comes as packed bits, and is unpacked for a few texts at a time.
    """
    drawn = np.random.default_rng(3).permutation(len(labels))
    each = max(1, LANDMARKS // len(languages))
    chosen = np.concatenate([drawn[labels[drawn] == k][:each] for k in range(len(languages))])
    landmarks = _unpacked(bits[chosen])
    among = kernel(landmarks, landmarks).astype(float)
    values, vectors = np.linalg.eigh(among)
    root = vectors / np.sqrt(np.maximum(values, 1e-6)) @ vectors.T
    balance = 1 / np.maximum(1, np.bincount(labels, minlength=len(languages)))
    among_x = RIDGE * np.diag([*[1.0] * len(landmarks), 1e-6]) / len(languages)
    with_wanted = np.zeros((len(among_x), len(languages)))
    for at in range(0, len(labels), 2048):
        own = labels[at : at + 2048]
        x = np.column_stack([kernel(_unpacked(bits[at : at + 2048]), landmarks) @ root, np.ones(len(own))])
        balanced = x * balance[own][:, None]
        among_x += x.T @ balanced
        with_wanted += balanced.T @ np.where(own[:, None] == np.arange(len(languages)), 1.0, -1.0)
    solved = np.linalg.solve(among_x, with_wanted)
    weights = np.vstack([root @ solved[:-1], solved[-1:]])
    return LanguageModel(languages, landmarks.astype(bool), weights.astype(np.float32))


def _pieces(text: str) -> list[str]:
    return [text, *(text[at : at + n] for n in PIECE_CHARACTERS for at in (len(text) // 3,) if len(text) > 2 * n)]


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(lang, piece) for lang, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "text")), strict=True) for piece in _pieces(text)]
        for row, _, present, lettered in gram_presence(pa.array([piece for _, piece in rows], pa.large_string())):
            kept = np.flatnonzero(lettered)
            bits = [np.packbits(present[i].astype(bool)).tobytes() for i in kept]
            yield pa.RecordBatch.from_arrays([pa.array([rows[row + i][0] for i in kept], pa.string()), pa.array(bits, pa.binary())], ["lang", "bits"])


def fit_languages(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Fit the model on a bounded sample of texts of every known language.

    Rows whose text or language is NULL are left out. At most `TRAINING_TEXTS` of each
    language and `ALL_TRAINING_TEXTS` together are used, so the sample does not grow
    with the number of languages.
    """
    rows = labelled.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"), F.col(language_column).cast("string").alias("lang"))
    known = rows.filter("text is not null and lang is not null")
    counts = known.groupBy("lang").agg(F.count("*").alias("texts")).orderBy(F.desc("texts"), "lang").limit(MOST_LANGUAGES).checkpoint()
    texts = min(TRAINING_TEXTS, ALL_TRAINING_TEXTS // max(1, counts.count()))
    draw = F.pmod(F.xxhash64("id", F.lit(23)), F.lit(1 << 30)) / float(1 << 30)
    # A share of each language that holds a few times the texts needed, then the exact number.
    some = known.withColumn("draw", draw).join(F.broadcast(counts), "lang").filter(F.col("draw") * F.col("texts") <= 4 * texts + 16)
    some = some.withColumn("nth", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "id"))).filter(F.col("nth") <= texts)
    found = some.select("lang", "text").mapInArrow(_training_rows, "lang string, bits binary").toPandas()
    languages = sorted(set(found["lang"]))
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS), bool), np.zeros((1, 0), np.float32))
    found = found.sort_values(["lang", "bits"])
    bits = np.frombuffer(b"".join(found["bits"]), np.uint8).reshape(-1, BUCKETS // 8)
    return fit_kernel_ridge(bits, np.searchsorted(languages, found["lang"].to_numpy(str)), languages)


def _predicted(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = model.predict(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(names, pa.string()), pa.array(scores)], ["id", "language", "score"])

    return run


def identify_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`id_column`, `language` and `score` (0 to 1) of every document, from its whole text.

    NULL texts and texts without a letter are `und`, with a score of 0. Repeated
    rows and rows without an id each get a row. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, language string, score double"
    return texts.mapInArrow(_predicted(model), schema).withColumnRenamed("id", id_column)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of all documents, learned from those that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    out = held_out("doc_id", 4, 2)
    found = identify_languages(docs, fit_languages(docs.filter(~out)))
    return found.select("doc_id", out.alias("held_out"), F.col("language").alias("lang_pred"), "score")
