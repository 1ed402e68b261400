"""Near-duplicates, embeddings and benchmark overlap against plain all-pairs versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from leadlake.llm import decontaminate, embeddings, minhash
from leadlake.llm.graph import spanning_links

DOCS = "doc_id long, text string, bands string"
VOCABULARY = [f"w{i}" for i in range(300)]


def components(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in ids}


def made_up_texts(seed: int) -> list[str | None]:
    """Random texts, edited copies of them, and odd ones."""
    rng = random.Random(seed)
    texts: list[str | None] = [None, "", " \t\n", "one two", "ONE  two", "one two three four five", "Ünï cödé   x y z"]
    for _ in range(12):
        words = rng.choices(VOCABULARY, k=rng.choice([6, 60, 200]))
        texts.append(" ".join(words))
        for _ in range(5):
            copy = list(words)
            for _ in range(rng.choice([0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(VOCABULARY)
            texts.append("  ".join(copy).upper())
    return texts


@pytest.mark.parametrize("block", [1024, 4])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK_DOCUMENTS", block)
    texts = dict(enumerate(made_up_texts(3)))
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    want = components(texts, lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], DOCS)
    rows = minhash.near_duplicates(docs, shingle_words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(sets[i]), want[i], want[i] == i) for i in texts}


def test_near_duplicates_of_rows_without_an_id_and_of_no_rows(spark):
    text = " ".join(VOCABULARY)
    docs = spark.createDataFrame([(None, text, ""), (7, text + " end", ""), (7, text + " end", ""), (None, "alone", "")], DOCS)
    rows = sorted(minhash.near_duplicates(docs).collect(), key=str)
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in rows) == [("7", "7", True), ("7", "7", True), ("None", "7", False), ("None", "None", False)]
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_spanning_links_keep_components():
    rng = np.random.default_rng(1)
    for _ in range(100):
        n = int(rng.integers(1, 25))
        linked = rng.random((n, n)) < rng.random() * 0.2
        linked |= linked.T
        members, roots = spanning_links(*np.nonzero(linked), n)
        found = np.arange(n)
        found[members] = roots
        assert found.tolist() == list(components(range(n), lambda a, b, x=linked: x[a, b]).values())


def test_similar_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL_VECTORS", 20)
    monkeypatch.setattr(embeddings, "BLOCK_BYTES", 1500)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 6))
    vectors = [(c + rng.normal(size=6) * s).tolist() for c in centres for s in (0, 0, 0.05, 0.1, 0.2, 0.3, 0.5)]
    vectors += [None, [], [0.0] * 6, [float("nan")] * 6, [1.0, None, *[0.0] * 4], [1e200, *[0.0] * 5], [2.0]]
    rows = embeddings.similar_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()

    def unit(v):
        if not v or None in v or not np.isfinite(v).all() or not any(v):
            return np.zeros(6)
        v = np.array([*v, *[0.0] * (6 - len(v))]) / max(map(abs, v))
        return v / np.linalg.norm(v)

    units = np.array([unit(v) for v in vectors])
    near = units @ units.T >= 0.95
    np.fill_diagonal(near, False)
    want = components(range(len(vectors)), lambda a, b: near[a, b])
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in rows} == {i: (near[i].sum(), want[i], want[i] == i) for i in want}
    assert embeddings.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_a_vector_near_all_cells_is_sent_once_per_part():
    units = np.random.default_rng(1).normal(size=(4000, 32))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    centres = embeddings.fit_centres(units, 100).astype(np.float32)
    codes = embeddings._binary(np.rint(units * embeddings.SCALE).astype(np.int16))
    nodes = pa.array(np.random.default_rng(2).integers(-(2**63), 2**63, len(units)))
    sizes = np.bincount((embeddings._decoded(codes, 32) @ centres.T).argmax(axis=1), minlength=100)
    deal = embeddings._dealt(embeddings._Cells(centres, 0.95), np.cumsum([0, *sizes]), 4)
    sent = pa.Table.from_batches(deal([pa.RecordBatch.from_arrays([nodes, nodes, codes], ["node", "copies", "code"])]))
    assert len(sent) <= 4 * len(units)
    assert len(set(sent["block"].to_pylist())) == 10


def test_pairs_at_the_very_limit_are_decided_by_whole_vectors(spark):
    angles = [np.arccos(0.95 + step) for step in (1e-9, -1e-9, 1e-6, -1e-6)]
    vectors = [[1.0, 0.0, 0.0]] + [[np.cos(a), np.sin(a) * np.cos(i * np.pi / 2), np.sin(a) * np.sin(i * np.pi / 2)] for i, a in enumerate(angles)]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    found = embeddings.similar_vectors(spark.createDataFrame([*rows, (9, rows[1][1])], "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {0: (3, 0), 1: (2, 0), 2: (0, 2), 3: (1, 0), 4: (0, 4), 9: (2, 0)}


def test_benchmark_overlap_matches_a_search_of_every_window(spark):
    rng = random.Random(4)
    items = {i: rng.choices(VOCABULARY, k=rng.choice([3, 12, 13, 30])) for i in range(20)} | {20: []}
    items[21] = items[0]
    docs: dict[int, list[str]] = {}
    for i in range(60):
        words = rng.choices(VOCABULARY, k=rng.choice([0, 5, 100, 900]))
        for _ in range(rng.choice([0, 1, 2])):
            passage = items[rng.randrange(20)]
            at, cut = rng.randrange(len(words) + 1), rng.choice([0, 0, 5])
            words[at:at] = passage[cut:]
        docs[i] = words
    windows: dict[tuple, set[int]] = {}
    for i, words in items.items():
        size = min(13, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[k : k + size]), set()).add(i)
    want = {}
    for i, words in docs.items():
        hit, found = set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[tuple(words[k : k + size])]
        want[i] = (len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(22, None)], "item_id long, text string")
    texts = spark.createDataFrame([(i, " - ".join(w).upper(), "") for i, w in docs.items()] + [(99, None, "")], DOCS)
    rows = decontaminate.benchmark_overlap(texts, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in rows} == want | {99: (0, 0, [], False)}
    assert decontaminate.benchmark_overlap(texts, benchmark.limit(0)).filter("n_hit > 0").count() == 0
    assert decontaminate.benchmark_overlap(texts.limit(0), benchmark).count() == 0


def test_a_window_of_many_items_and_repeated_documents(spark):
    """One prompt line that a thousand items share, and texts that are given twice or very long."""
    prompt = " ".join(VOCABULARY[:14])
    benchmark = spark.createDataFrame([(f"i{i}", f"{prompt} only{i}") for i in range(1000)], "item_id string, text string")
    long_text = "w299 " * 400_000 + prompt
    rows = [(1, prompt), (1, prompt), (2, long_text), (3, prompt[:-4])]
    found = decontaminate.benchmark_overlap(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    got = sorted((r.doc_id, r.n_words, r.n_hit, len(r["items"]), r.contaminated) for r in found)
    assert got == [(1, 14, 14, 1000, True), (1, 14, 14, 1000, True), (2, 400_014, 14, 1000, False), (3, 13, 13, 1000, True)]
