"""Exact duplicates, fill-in-the-middle texts and ranked search, against SQL and plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from leadlake.llm import chunk_dedup, fill_middle, search
from tests.compare import diff, rows_of_duck, rows_of_spark

BLANKS = " " * 300_000
# Made up for these tests: odd texts of every kind the operators must bear.
TEXTS = [
    "One sentence. Another one! " * 700,
    "One sentence. Another one! " * 700 + "x",
    None,
    "",
    BLANKS,
    BLANKS + "a",
    "naïve café 漢字 🙂 é",
    "a <P> marker",
    "ends with <",
    "S> begins like a marker's end <",
    "same words here",
    "Same Words here",
    "same words here",
]

QUERIES = [
    (chunk_dedup.document_exact_duplicates, chunk_dedup.EXACT_DUPLICATES_SQL),
    (fill_middle.documents_fill_in_middle, fill_middle.FILL_MIDDLE_SQL),
    (search.best_documents_per_item, search.BEST_DOCUMENTS_SQL),
]


def documents(spark, texts=TEXTS):
    """Texts with ids from 1, and columns that share names with those the operators use inside."""
    rows = [(i, t, "x", 0, "y") for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, same string, row int, id string").repartition(3)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(("job", "sql"), QUERIES, ids=lambda x: getattr(x, "__name__", ""))
def test_jobs_match_their_sql(spark, data_dir, folder, job, sql):
    tables = f"{data_dir}/{folder}"
    con = duckdb.connect()
    for table in ("documents", "benchmark"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{tables}/{table}.parquet')")
    difference = diff(rows_of_spark(job(spark, tables)), rows_of_duck(con, sql))
    assert not difference, difference


def test_identical_texts_share_the_largest_id(spark):
    got = {r["doc_id"]: r for r in chunk_dedup.exact_duplicates(documents(spark)).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS, 1):
        same = [j for j, other in enumerate(TEXTS, 1) if (other or "") == (text or "")]
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (max(same), len(same), i == max(same))


def test_clashing_identifiers_are_found_and_replaced(spark):
    def weak(value, seed):
        return F.lit(0) if seed == 0 else chunk_dedup.content_print(value, seed)

    strong = chunk_dedup.exact_duplicates(documents(spark))
    assert not diff(rows_of_spark(chunk_dedup.exact_duplicates(documents(spark), identify=weak)), rows_of_spark(strong))


def test_one_row_of_a_repeated_id_is_kept(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    rows = chunk_dedup.exact_duplicates(docs).filter("kept").collect()
    assert sorted((r["keep_id"] or 0, r["group_size"]) for r in rows) == [(0, 2), (1, 3)]


def test_outputs_give_back_the_texts(spark):
    docs = documents(spark, TEXTS * 8)
    rows = fill_middle.fill_in_middle(docs).withColumn("restored", fill_middle.restored_text(F.col("output"), F.col("form"))).collect()
    forms = Counter(r["form"] for r in rows)
    assert len(rows) == len(TEXTS) * 8 and set(forms) == {"plain", "psm", "spm"}
    for row in rows:
        text = TEXTS[(row["doc_id"] - 1) % len(TEXTS)] or ""
        assert row["restored"] == text and row["n"] == len(text)
        if not text or "<P>" in text:
            assert row["form"] == "plain"
        if row["form"] == "psm":
            assert row["output"].startswith("<P>" + text[: row["prefix_chars"]] + "<S>")
            assert row["output"].endswith("<M>" + text[row["prefix_chars"] :][: row["middle_chars"]])


def test_chunks_find_every_code_point_and_marker():
    text = "aé漢🙂" * 9000 + "<" + "P>"
    raw = text.encode()
    for ends in (fill_middle.chunk_ends(np.frombuffer(raw, np.uint8)).tolist(), [len(raw) - 2], list(range(1, 300))):
        chunked = fill_middle.ChunkedText(raw, ends)
        assert chunked.length == len(text) and chunked.marked
        for point in (0, 1, 2, 3, 77, 20_001, len(text) - 1, len(text)):
            assert chunked.byte_of(point) == len(text[:point].encode())


def _words(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(texts, queries, top):
    counted = {i: Counter(_words(t)) for i, t in enumerate(texts, 1) if _words(t)}
    total = sum(c.total() for c in counted.values())
    found = []
    for item, query in enumerate(queries):
        scores = Counter()
        for word in _words(query):
            holders = {i for i, c in counted.items() if word in c}
            weight = math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * len(holders) + 1)))
            for i in holders:
                normaliser = 75 + 25 * counted[i].total() * len(counted) // total
                scores[i] += weight * (10**9 * counted[i][word] // (1000 * counted[i][word] + 12 * normaliser))
        ranked = sorted((-score, i) for i, score in scores.items() if score > 0)[:top]
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(ranked, 1)]
    return found


def test_search_equals_scoring_every_document(spark, monkeypatch):
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(60)]
    chance = 1 / np.arange(1, 61)
    texts = [" ".join(rng.choice(vocabulary, rng.integers(1, 90), p=chance / chance.sum())) for _ in range(400)]
    texts += TEXTS + texts[:30]
    queries = [" ".join(rng.choice(vocabulary, 7)) for _ in range(12)] + ["same same WORDS", None, "", "absent", "w3 " * 5000, "漢字"]
    monkeypatch.setattr(search, "QUERY_BLOCK_WORDS", 40)
    asked = spark.createDataFrame(list(enumerate(queries)), "item_id long, text string")
    got = search.best_documents(documents(spark, texts), asked, top=5, block_postings=100)
    assert sorted(map(tuple, got.collect())) == brute_force(texts, queries, 5)


def test_empty_tables(spark):
    docs, some = documents(spark, []), documents(spark)
    items = spark.createDataFrame([("q", "same")], "item_id string, text string")
    assert chunk_dedup.exact_duplicates(docs).collect() == []
    assert fill_middle.fill_in_middle(docs).collect() == []
    assert search.best_documents(docs, items).collect() == []
    assert search.best_documents(some, items.limit(0)).collect() == []
    assert search.best_documents(some, items).select("item_id", "doc_id").collect() == [("q", 11), ("q", 12), ("q", 13)]
