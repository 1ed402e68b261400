"""Files that arrive one after another change only what their rows concern, and a batch that runs again changes nothing."""

from __future__ import annotations

import csv
import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from leadlake.feeds import FEEDS
from leadlake.streaming.keyed import BestRows, _packed, _unpacked

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
# The report of the made-up rows, worked out by hand.
FIRST = [(D1, "alpha", 10.0, 1, 2), (D1, "beta", 0.0, 0, 2), (D2, None, 7.0, 0, 0), (D2, "beta", -5.0, 1, 0)]


def test_packed_texts_sort_like_their_parts(spark):
    texts = [None, "", "a", "a\x00", "a\x00b", "a\x01", "a\x02", "ab", "é", "\U0001f642"]
    pairs = [(a, b) for a in texts for b in texts]
    df = spark.createDataFrame(pairs, "a string, b string").withColumn("packed", _packed([F.col("a"), F.col("b")]))
    rows = df.select("a", "b", "packed", _unpacked(F.col("packed"), 0), _unpacked(F.col("packed"), 1)).collect()
    assert all((r[0], r[1]) == (r[3], r[4]) for r in rows)
    in_order = [(r[0], r[1]) for r in sorted(rows, key=lambda r: r["packed"])]
    assert in_order == sorted(pairs, key=lambda p: [(t is None, t or "") for t in p])


def test_the_rows_of_a_slot_are_taken_as_one_table():
    class Held:
        value, stored = None, 0

        def get(self):
            return self.value

        def update(self, value):
            self.value, self.stored = value, self.stored + 1

    rows, held = BestRows(), Held()
    rows._slot = held

    def told(*batch):
        frame = pd.DataFrame(batch, columns=["keys", "texts", "amount", "src_file", "arrived"]).astype({"amount": "float64"})
        changes = [tuple(r) for t in rows.handleInputRows(("leads", 1), iter([frame]), None) for r in t[["keys", "texts", "amount", "sign"]].itertuples(index=False)]
        return [(k, t, None if a != a else a, s) for k, t, a, s in changes]

    assert told(("k", "t", None, "f", 1), ("k", "t", 5.0, "f", 1), ("l", "u", None, "f", 1)) == [("k", "t", 5.0, 1), ("l", "u", None, 1)]
    assert told(("k", "t", 5.0, "g", 2)) == []
    assert told(("k", "t", 4.0, "g", 2), ("l", "v", 1.0, "g", 2)) == [("k", "t", 5.0, -1), ("k", "t", 4.0, 1)]
    assert held.stored == 2
