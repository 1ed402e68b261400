"""Keyed clean tables whose best row per key lives in the stream's state store.

Per key, the clean result is the smallest candidate row by the clean route's
ordering. The state store holds that row, so a micro-batch learns from the store
alone which rows it replaces: it gives out each row that leaves the clean table
(``sign`` -1) and each that enters it (``sign`` 1), and reads nothing stored.
Rows that enter are kept in a folder named by the batch number; a batch that runs
again starts from the same state and replaces its own folder.

Rows whose event time is NULL count too, as a later file can still replace them;
readers of the clean result drop them.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from leadlake.feeds import Feed
from leadlake.operators.clean import dedup_by_key, fill_defaults, lowercase_columns, trim_blank_to_null
from leadlake.operators.scan import strict_scan
from leadlake.session import path_exists

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PARTITIONS = "spark.sql.shuffle.partitions"
#: A stream may start before all executors have come, so the store has so many partitions at least.
LEAST_PARTITIONS = 24
#: Keys are dealt to so many slots of the state store; a stream keeps the number it started with.
SLOTS = 1024
_ORIGIN = "src_file string, arrived long"
_CHANGES = f"_feed string, {_ORIGIN}, keys string, texts string, amount double, sign int"
#: Between the texts of a packed one, and in place of a zero character inside them; both sort before all other text.
_NEXT, _ZERO = "\x00\x01", "\x00\x02"


def candidates(cells: DataFrame, feed: Feed, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean-route rows before de-duplication: strict scan, trim, labels, defaults."""
    scanned = strict_scan(cells, feed, keep=keep)
    return fill_defaults(lowercase_columns(trim_blank_to_null(scanned, feed.text_columns), feed.lowercase), feed.defaults)


def write_batch(rows: DataFrame, path: str, batch: int) -> None:
    """Store the rows of one batch, in place of what an earlier try of it left."""
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch}")


def read_batches(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The rows of all batches, with their ``batch`` number; filters on it prune folders."""
    ddl = f"{ddl}, batch long"
    if not path_exists(spark, path):
        return spark.createDataFrame([], ddl)
    return spark.read.schema(ddl).option("basePath", path).parquet(path)


def _as_text(feed: Feed, column: str) -> Column:
    """A text, time or day as text that sorts like it."""
    if feed.kind(column) == "timestamp":
        # Shifted to be positive, so that all have 20 digits.
        return F.lpad((F.unix_micros(column) + F.lit(10**18)).cast("string"), 20, "0")
    return F.col(column).cast("string")


def _from_text(feed: Feed, column: str, text: Column) -> Column:
    if feed.kind(column) == "timestamp":
        return F.timestamp_micros(text.cast("long") - F.lit(10**18))
    return text.cast(feed.kind(column))


def _packed(texts: Iterable[Column]) -> Column:
    """Several texts as one that sorts like them, each ascending with NULL last."""
    return F.concat_ws(_NEXT, *[F.when(t.isNull(), "1").otherwise(F.concat(F.lit("0"), F.replace(t, F.lit("\x00"), F.lit(_ZERO)))) for t in texts])


def _unpacked(packed: Column, place: int) -> Column:
    """The text at a place of a packed one."""
    text = F.split_part(packed, F.lit(_NEXT), F.lit(place + 1))
    return F.when(text.startswith("0"), F.replace(F.substring(text, F.lit(2), F.length(text)), F.lit(_ZERO), F.lit("\x00")))


def _uniform(rows: DataFrame, feed: Feed) -> DataFrame:
    """The rows of any feed in one shape: keys, texts in ranking order, then the amount that ranks last."""
    texts = [_as_text(feed, c) for c in feed.order if feed.kind(c) != "double"]
    amounts = [F.col(c) for c in feed.order if feed.kind(c) == "double"] or [F.lit(None).cast("double")]
    keys = _packed(_as_text(feed, c) for c in feed.key)
    return rows.select(F.lit(feed.name).alias("_feed"), "src_file", "arrived", keys.alias("keys"), _packed(texts).alias("texts"), amounts[0].alias("amount"))


def changed_rows(changes: DataFrame, feed: Feed) -> DataFrame:
    """The typed rows of one feed among the changes of a batch, with their ``sign`` and the file that made the change."""
    texts = [c for c in feed.order if feed.kind(c) != "double"]
    values = {c: _from_text(feed, c, _unpacked(F.col("keys"), i)) for i, c in enumerate(feed.key)}
    values |= {c: _from_text(feed, c, _unpacked(F.col("texts"), i)) for i, c in enumerate(texts)}
    values |= {c: F.col("amount") for c in feed.order if feed.kind(c) == "double"}
    return changes.filter(F.col("_feed") == feed.name).select(*[values[c].alias(c) for c in feed.columns], "sign", "src_file", "arrived")


class BestRows(StatefulProcessor):
    """Holds the smallest row of each key of a slot, and tells when another one takes its place.

    A slot's rows arrive, and are stored, as one value, as a call for each row or
    key takes far longer than the comparison. With ``per_file``, the files of
    a batch follow each other by arrival, and each change is told with the file that
    made it. Else only the change by the whole batch is.
    """

    def __init__(self, per_file: bool = False):
        self._per_file = per_file

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._slot = handle.getValueState("best", "rows binary")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:  # the names are Spark's
        # A row is (texts, no amount, amount, file, arrival), so rows compare as they rank.
        best: dict[tuple, tuple] = {}
        for frame in rows:
            amounts = frame["amount"].fillna(0.0).tolist()
            ranked = zip(frame["texts"].tolist(), frame["amount"].isna().tolist(), amounts, frame["src_file"].tolist(), frame["arrived"].tolist(), strict=True)
            for keys, row in zip(frame["keys"].tolist(), ranked, strict=True):
                step = (keys, row[4], row[3]) if self._per_file else (keys,)
                if step not in best or row < best[step]:
                    best[step] = row
        stored = self._slot.get()
        slot = pickle.loads(stored[0]) if stored else {}
        changed, rows_told, signs = [], [], []
        for step in sorted(best) if self._per_file else best:
            keys, row = step[0], best[step]
            held = slot.get(keys)
            if held is not None and held <= row[:3]:
                continue
            if held is not None:
                changed.append((keys, row[3], row[4]))
                rows_told.append(held)
                signs.append(-1)
            slot[keys] = row[:3]
            changed.append((keys, row[3], row[4]))
            rows_told.append(slot[keys])
            signs.append(1)
        if changed:
            self._slot.update((pickle.dumps(slot, pickle.HIGHEST_PROTOCOL),))
            (names, files, arrivals), (texts, no_amount, amounts) = zip(*changed, strict=True), zip(*rows_told, strict=True)
            told = {"_feed": key[0], "src_file": files, "arrived": arrivals, "keys": names, "texts": texts, "amount": amounts, "sign": signs}
            yield pd.DataFrame(told).assign(amount=lambda t: t["amount"].mask(np.array(no_amount)))

    def close(self) -> None:
        pass


def keyed_changes(cells_by_feed: Iterable[tuple[Feed, DataFrame]], per_file: bool = False) -> DataFrame:
    """The rows that leave and enter the clean tables as landed cells stream in; ``changed_rows`` reads them."""
    rows = reduce(DataFrame.unionByName, [_uniform(candidates(cells, feed, ("src_file", "arrived")), feed) for feed, cells in cells_by_feed])
    slots = rows.withColumn("slot", F.pmod(F.xxhash64("keys"), F.lit(SLOTS))).groupBy("_feed", "slot")
    return slots.transformWithStateInPandas(BestRows(per_file), _CHANGES, "Update", "None")


@contextmanager
def state_store(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, in no more partitions than the cluster works on in two turns.

    Each batch opens, changes and commits the store of every partition and starts a Python
    worker for it, which takes longer than the rows of a small one. A lower number of shuffle partitions in the
    session's settings holds; these are as before afterwards.
    """
    few = min(int(spark.conf.get(_PARTITIONS)), max(2 * spark.sparkContext.defaultParallelism, LEAST_PARTITIONS))
    ours = {_PROVIDER: _ROCKSDB, _PARTITIONS: str(few)}
    before = {name: spark.conf.get(name, None) for name in ours}
    for name, value in ours.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@dataclass(frozen=True)
class KeyedTable:
    """A keyed clean table of one feed at ``path``."""

    spark: SparkSession
    path: str
    feed: Feed

    def add(self, changes: DataFrame, batch: int) -> None:
        """Store the rows that enter the table with a batch; those they replace are larger and need no mark."""
        write_batch(changes.filter("sign = 1").drop("sign"), self.path, batch)

    def read(self) -> DataFrame:
        """Every row that entered the table, with its batch and file."""
        return read_batches(self.spark, self.path, f"{self.feed.ddl()}, {_ORIGIN}")

    def current(self) -> DataFrame:
        """The clean result: one row per key, rows without an event time removed."""
        best = dedup_by_key(self.read().select(*self.feed.columns), self.feed.key, self.feed.order)
        return best.filter(F.col(self.feed.event).isNotNull())
