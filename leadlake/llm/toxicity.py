"""Toxicity scores that see through disguised spelling.

Disguised words are read as the output of a noisy channel: digits and signs
stand for letters, letters are repeated, or a word is spelled out with gaps. The
possible readings of such a stretch form a lattice, and the Viterbi algorithm
picks the likeliest one under a character language model counted over all
documents. A classifier then scores the restored text by the strongest evidence
among its words and word beginnings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.llm.fitting import fit_logistic, held_out, logistic, sampled
from leadlake.llm.text_hash import ALPHANUMERIC_WORDS, prefix_hashes, text_slices

#: The classifier learns from at most so many labelled documents.
TRAINING_DOCUMENTS = 40_000
FEATURES = 1 << 20
PREFIX_BYTES = (4, 5, 6, 7, 9, 1 << 30)
STRONG_EVIDENCE = 2.5

#: Letters that a digit or sign can stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c",
}
_UNIT = r"(?:[^\W_]|[@$!|+(])"
_DISGUISED = re.compile(
    r"(?<![^\W_])(?<![@$!|+(])(?:"
    rf"{_UNIT}([ .*_-]){_UNIT}(?:\1{_UNIT}(?!{_UNIT})){{2,}}+"  # four single letters or signs or more with the same gap
    rf"|(?:([^\W\d_])(?!\2))*+{_UNIT}++"  # a word with a sign, a digit or a letter twice in a row
    r")"
)
_RUNS = re.compile(r"(?:([^\W\d_])(?!\1))++|(.)\2*+", re.DOTALL)
#: Numbers, lists of digits, and signs that stand alone are no disguised words.
_PLAIN = re.compile(r"[$+(]*[0-9]+(?:[ .*_-][0-9]+)*[+!]*|(\W)\1*")
#: Costs of a letter that is written twice for disguise, and of a sign or digit that stands for itself in a word.
DOUBLED, LITERAL = 6.0, 8.0
_CLASSES = 64


def _letter_classes() -> np.ndarray:
    """A class for each code point up to U+FFFF: 0 for what is no letter, 1 to 26 for a to z."""
    classes = np.zeros(1 << 16, np.int64)
    for code in range(1 << 16):
        letter = chr(code)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            classes[code] = low - 96 if 97 <= low <= 122 else 27 + low % (_CLASSES - 27)
    return classes


_LETTERS = _letter_classes()
_LETTER_LIST = _LETTERS.tolist()


def character_counts(texts: pa.Array) -> np.ndarray:
    """How often each three letter classes follow each other in all texts."""
    counts = np.zeros(_CLASSES**3, np.int64)
    for row, end, _, _ in text_slices(texts):
        text = "\n".join(["", *(t or "" for t in texts[row:end].to_pylist()), ""])
        codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        classes = _LETTERS[np.minimum(codes, 0xFFFF)]
        classes = np.concatenate([[0], classes])
        counts += np.bincount((classes[:-2] * _CLASSES + classes[1:-1]) * _CLASSES + classes[2:], minlength=len(counts))
    return counts


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_CLASSES**3, np.int64)
    for batch in batches:
        total += character_counts(batch.column("text"))
    at = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(total[at])], ["at", "n"])


class Restorer:
    """Reads disguised stretches of a text under a character language model."""

    def __init__(self, counts: np.ndarray):
        pairs = counts.reshape(-1, _CLASSES)
        singles = pairs.reshape(_CLASSES, _CLASSES, _CLASSES).sum(axis=0)
        expected = (singles + 0.5) / (singles.sum(axis=1, keepdims=True) + 0.5 * _CLASSES)
        smoothed = pairs + 5 * np.tile(expected, (_CLASSES, 1))
        self.__setstate__(-np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype(np.float32).ravel())

    def __getstate__(self) -> np.ndarray:
        return np.array(self._costs, np.float32)

    def __setstate__(self, costs: np.ndarray) -> None:
        # Single items are read much faster from a list than from an array.
        self._costs: list[float] = costs.tolist()
        self._read: dict[str, str] = {}

    def _readings(self, stretch: str) -> Iterator[list[tuple[str, float]]]:
        """For each run of equal characters, or of plain letters, what it can stand for, itself included, and the cost of that."""
        gap = len(stretch) > 2 and stretch[1] in " .*_-" and stretch[1]
        for run in _RUNS.finditer(stretch):
            sign, n = run[2], len(run[0])
            if gap and sign == gap:
                yield [("", 0.0), (" ", 3.0)]
            elif sign in STANDS_FOR:
                punctuation = sign == "!" and run.end() == len(stretch) or sign == "(" and run.start() == 0
                letters = [(letter * k, DOUBLED if k < n == 2 else 0.0) for letter in STANDS_FOR[sign] for k in range(1, min(n, 2) + 1)]
                yield [(run[0], 0.0 if punctuation else LITERAL), *letters]
            elif sign and n > 1 and sign.isalpha():
                yield [(run[0], 0.0), (sign, DOUBLED if n == 2 else 0.0), *([(sign * 2, 0.0)] if n > 2 else [])]
            else:
                yield [(run[0], 0.0)]

    def restore_stretch(self, stretch: str) -> str:
        """The likeliest reading, by the Viterbi algorithm over the last two letters."""
        if _PLAIN.fullmatch(stretch):
            return stretch
        costs = self._costs
        best: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
        for readings in self._readings(stretch):
            reached: dict[tuple[int, int], tuple[float, tuple]] = {}
            for (a, b), (cost, done) in best.items():
                for reading, extra in readings:
                    x, y, total = a, b, cost + extra
                    for letter in reading:
                        z = _LETTER_LIST[min(ord(letter), 0xFFFF)]
                        total += costs[(x * _CLASSES + y) * _CLASSES + z]
                        x, y = y, z
                    if (x, y) not in reached or total < reached[x, y][0]:
                        reached[x, y] = (total, (done, reading))
            best = reached
        _, done = min(((cost + costs[(a * _CLASSES + b) * _CLASSES], done) for (a, b), (cost, done) in best.items()), key=lambda found: found[0])
        pieces = []
        while done:
            done, piece = done
            pieces.append(piece)
        return "".join(reversed(pieces))

    def restore(self, text: str) -> str:
        """The lower-cased text with every disguised stretch replaced by its reading."""

        def read(match: re.Match) -> str:
            stretch = match[0]
            found = self._read.get(stretch)
            if found is None:
                found = self.restore_stretch(stretch)
                if len(stretch) <= 50:
                    if len(self._read) > 100_000:
                        self._read.clear()
                    self._read[stretch] = found
            return found

        return _DISGUISED.sub(read, text.lower())

    def restore_all(self, texts: pa.Array) -> list[str]:
        return [self.restore(text or "") for text in texts.to_pylist()]


def word_features(texts: list[str]) -> Iterator[tuple[int, int, list[np.ndarray], np.ndarray]]:
    """(first row, end row, feature numbers by kind, row bounds) of the words of restored texts."""
    for row, end, raw, offsets in text_slices(pa.array(texts, pa.large_string())):
        hashes, bounds = prefix_hashes(raw, offsets, ALPHANUMERIC_WORDS, PREFIX_BYTES)
        yield row, end, [(h % np.uint64(FEATURES)).astype(np.int64) for h in hashes], bounds


@dataclass
class ToxicityModel:
    """A fitted model; `score` takes whole texts."""

    restorer: Restorer
    weights: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES, np.float32))
    final: np.ndarray = field(default_factory=lambda: np.array([0.0, 0.0, 0.0, -3.0]))

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """For each text: its strongest word, how many words are strong (log), and their share."""
        found = np.zeros((len(texts), 3))
        for row, end, features, bounds in word_features(self.restorer.restore_all(texts)):
            strength = np.maximum.reduce([self.weights[f] for f in features])
            strong = np.concatenate([[0], np.cumsum(strength > STRONG_EVIDENCE)])
            count = strong[bounds[1:]] - strong[bounds[:-1]]
            some = np.flatnonzero(np.diff(bounds))
            if len(some):
                found[row + some, 0] = np.maximum.reduceat(strength, bounds[some])
            found[row:end, 1] = np.log1p(count)
            found[row:end, 2] = count / np.maximum(1, np.diff(bounds))
        return found

    def score(self, texts: pa.Array) -> np.ndarray:
        return logistic(np.column_stack([self.evidence(texts), np.ones(len(texts))]) @ self.final)


def _feature_counts(restorer: Restorer):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, FEATURES), np.int32)
        for batch in batches:
            labels = batch.column("label").to_pylist()
            for row, end, features, bounds in word_features(restorer.restore_all(batch.column("text"))):
                for i in range(end - row):
                    present = np.unique(np.concatenate([f[bounds[i] : bounds[i + 1]] for f in features]))
                    counts[labels[row + i], present] += 1
        at = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), *(pa.array(c[at].astype(np.int64)) for c in counts)], ["at", "clean", "toxic"])

    return run


def word_weights(clean: np.ndarray, toxic: np.ndarray, documents: dict[int, int]) -> np.ndarray:
    """Log odds of a word in toxic against clean documents, from careful bounds of both rates.

    So a word that was seen a few times is weak evidence.
    """
    toxic = np.maximum(toxic, 0)
    return np.log((toxic - np.sqrt(toxic) + 0.2) / documents[1]) - np.log((clean + np.sqrt(clean) + 1) / documents[0])


def _evidence(models: list[ToxicityModel]):
    """Evidence for each text by the model of its own label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, model in enumerate(models):
                own = batch.filter(pc.equal(batch.column("label"), label))
                found = model.evidence(own.column("text"))
                yield pa.RecordBatch.from_arrays([own.column("label"), *map(pa.array, found.T)], ["label", "strongest", "strong", "share"])

    return run


def fit_toxicity(docs: DataFrame, labels: DataFrame, text_column: str = "text") -> ToxicityModel:
    """Fit the language model on all of `docs`, and the classifier on labelled ones.

    `labels` has `doc_id` and `toxic` (0 or 1); other values, NULLs and repeated
    ids are left out. At most `TRAINING_DOCUMENTS` labels are used. They weigh the
    words, and also turn evidence into a probability; for that, each document is
    judged by weights that leave its own words out. Without labels of both
    classes, every text scores low.
    """
    texts = docs.select("doc_id", F.col(text_column).cast("string").alias("text"))
    counts = np.zeros(_CLASSES**3, np.int64)
    counted = texts.select("text").mapInArrow(_counted, "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    counts[counted["at"]] = counted["n"]
    model = ToxicityModel(Restorer(counts))

    usable = labels.filter("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    chosen = F.broadcast(sampled(usable, "doc_id", TRAINING_DOCUMENTS))
    training = texts.join(chosen, "doc_id").select("text", "label").checkpoint()
    totals = {row["label"]: row["count"] for row in training.groupBy("label").count().collect()}
    if len(totals) < 2:
        return model
    seen = training.mapInArrow(_feature_counts(model.restorer), "at int, clean long, toxic long")
    seen = seen.groupBy("at").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).filter("toxic > 1").toPandas()
    clean, toxic = seen["clean"].to_numpy(float), seen["toxic"].to_numpy(float)
    model.weights[seen["at"]] = word_weights(clean, toxic, totals)
    others = [ToxicityModel(model.restorer), ToxicityModel(model.restorer)]
    others[0].weights[seen["at"]] = word_weights(np.maximum(clean - 1, 0), toxic, totals)
    others[1].weights[seen["at"]] = word_weights(clean, toxic - 1, totals)

    found = training.mapInArrow(_evidence(others), "label int, strongest double, strong double, share double").toPandas()
    model.final = fit_logistic(found[["strongest", "strong", "share"]].to_numpy(), found["label"].to_numpy(float), 0.1)
    return model


def _scored(model: ToxicityModel, text_column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(batch.column(text_column))
            yield batch.drop_columns([text_column]).append_column("toxicity", pa.array(scores))

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`id_column` and `toxicity` (0 to 1) of every document, from its whole text.

    NULL counts as empty, and a text without words scores low. Repeated rows and
    rows without an id each get a row. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, toxicity double"
    return texts.mapInArrow(_scored(model, "text"), schema).withColumnRenamed("id", id_column)


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labels that the model may learn from; every fifth document or so is held out."""
    return spark.read.parquet(f"{tables_dir}/labels.parquet").filter(~held_out("doc_id", 5, 0))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, and whether each was held out from learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    scores = score_toxicity(docs, fit_toxicity(docs, training_labels(spark, tables_dir)))
    return scores.select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )
