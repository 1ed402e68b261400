"""The jobs over whole tables return what plain Python works out from the same tables."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from leadlake.llm import chat, decontaminate, embeddings, language, minhash, packing, sharding, toxicity
from tests.llm.test_groups import components


@pytest.fixture(scope="module")
def tables(data_dir) -> str:
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def texts(spark, tables) -> dict[int, str | None]:
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}


def by_id(frame, key: str = "doc_id") -> dict:
    rows = frame.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def lower_words(pattern: str, text: str | None) -> list[str]:
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def crc(value: int) -> int:
    return zlib.crc32(str(value).encode())


def test_near_duplicates(spark, tables, texts):
    sets = {}
    for i, text in texts.items():
        words = lower_words(r"[^\x20\x09-\x0D]+", text)
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()

    def linked(a, b):
        x, y = sets[a], sets[b]
        return 100 * min(len(x), len(y)) >= 80 * max(len(x), len(y), 1) and 100 * len(x & y) >= 80 * len(x | y)

    want = components(list(texts), linked)
    found = by_id(minhash.document_near_duplicates(spark, tables))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == {i: (len(sets[i]), want[i], want[i] == i) for i in texts}


def test_similar_embeddings(spark, tables):
    vectors = {}
    for row in spark.read.parquet(f"{tables}/embeddings.parquet").collect():
        v = np.array([np.nan if x is None else x for x in row["embedding"] or []], float)
        vectors[row["vec_id"]] = v / np.linalg.norm(v) if len(v) and np.isfinite(v).all() and v.any() else None

    def linked(a, b):
        x, y = vectors[a], vectors[b]
        return x is not None and y is not None and len(x) == len(y) and x @ y >= 0.95

    want = components(list(vectors), linked)
    found = by_id(embeddings.embedding_near_duplicates(spark, tables), "vec_id")
    links = {a: sum(a != b and linked(a, b) for b in vectors) for a in vectors}
    assert {i: (r["n_links"], r["component_id"], r["kept"]) for i, r in found.items()} == {i: (links[i], want[i], want[i] == i) for i in vectors}


def test_benchmark_overlap(spark, tables, texts):
    pattern, holders = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", defaultdict(set)
    for row in spark.read.parquet(f"{tables}/benchmark.parquet").collect():
        words = lower_words(pattern, row["text"])
        for k in range(max(1, len(words) - 12) if words else 0):
            holders[tuple(words[k : k + 13])].add(row["item_id"])
    lengths = {len(w) for w in holders}
    want = {}
    for i, text in texts.items():
        words, hit, items = lower_words(pattern, text), set(), set()
        for n in lengths:
            for k in range(len(words) - n + 1):
                if (window := tuple(words[k : k + n])) in holders:
                    hit |= set(range(k, k + n))
                    items |= holders[window]
        digest = hashlib.sha256(",".join(sorted(map(str, items))).encode()).hexdigest()
        want[i] = (i, len(words), len(hit), len(items), digest, bool(hit) and 20 * len(hit) >= len(words))
    assert any(w[5] for w in want.values())
    assert {i: tuple(r) for i, r in by_id(decontaminate.document_benchmark_overlap(spark, tables)).items()} == want


def test_shards(spark, tables, texts):
    found = by_id(sharding.document_shards(spark, tables))
    data = {i: (t or "").encode() for i, t in texts.items()}
    assert {i: (r["size"], r["text_crc32"]) for i, r in found.items()} == {i: (len(b) + 1, zlib.crc32(b)) for i, b in data.items()}
    assert {(r["law"], r["grown_shard"]) for r in found.values()} == {("bytes", None)}
    together, slots, sizes = defaultdict(set), defaultdict(list), Counter()
    for i, r in found.items():
        together[data[i]].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert all(len(shards) == 1 for shards in together.values())
    assert sorted(slots) == list(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    heaviest = max(sum(found[i]["size"] for i in data if data[i] == b) for b in together)
    assert max(sizes.values()) - min(sizes.values()) <= heaviest


def test_packed_documents(spark, tables, texts):
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.packed_documents(spark, tables).collect():
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    assert pieces.keys() == texts.keys()
    for i, text in texts.items():
        ids, at = [*encode(text or "", add_special_tokens=False).ids, 1], 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            held = np.array(ids[at : at + r["length"]], "<u4")
            assert (r["start"], r["ids_crc32"], r["doc_tokens"]) == (at, zlib.crc32(held.tobytes()), len(ids)) and r["length"] > 0
            at += r["length"]
        assert at == len(ids)
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 2048
    assert sum(n for held in sequences.values() for _, n in held) > 0.95 * 2048 * len(sequences)


def test_conversation_digests(spark, tables):
    rows = spark.read.parquet(f"{tables}/conversations.parquet")
    turns = defaultdict(list)
    for r in rows.collect():
        turns[r["conv_id"]].append((r["turn"], r["role"] or "", r["text"] or ""))
    found = by_id(chat.conversation_digests(rows), "conv_id")
    assert found.keys() == turns.keys()
    ordered = 0
    for i, said in turns.items():
        assert found[i]["n_turns"] == len(said)
        if len({t for t, _, _ in said} - {None}) < len(said):
            continue  # Only the turn's number says which of two turns comes first.
        ordered += 1
        said.sort()
        learned = "".join(text for _, role, text in said if role == "assistant")
        want = [hashlib.sha256(t.encode()).hexdigest() for t in ("".join(f"{role}\n{text}\n" for _, role, text in said), learned)]
        assert [found[i]["turns_sha256"], found[i]["loss_sha256"], found[i]["loss_chars"]] == [*want, len(learned)]
    assert ordered > 50


def test_languages(spark, tables, texts):
    found = by_id(language.document_languages(spark, tables))
    labels = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    assert {i: r["held_out"] for i, r in found.items()} == {i: crc(i) % 4 == 2 for i in texts}
    assert {r["lang_pred"] for r in found.values()} <= {*labels.values(), "und"} and all(0 <= r["score"] <= 1 for r in found.values())
    assert all((r["lang_pred"] == "und") == (not any(c.isalpha() for c in texts[i] or "")) for i, r in found.items())
    judged = [r["lang_pred"] == labels[i] for i, r in found.items() if r["held_out"] and labels[i] and texts[i]]
    assert len(judged) > 100 and np.mean(judged) > 0.95


def test_toxicity(spark, tables, texts):
    found = by_id(toxicity.document_toxicity(spark, tables))
    assert {i: r["held_out"] for i, r in found.items()} == {i: crc(i) % 5 == 0 for i in texts}
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in found.values())
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    judged = [r["predicted"] == labels[i] for i, r in found.items() if r["held_out"] and labels.get(i) is not None]
    assert len(judged) > 50 and np.mean(judged) > 0.9
