"""Campaigns over time: keys that never change, and the days on which spending moves to a new level."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.operators.filters import filter_non_empty
from leadlake.operators.ranking import surrogate_key
from leadlake.session import file_names, write_once

#: A stretch of steady spending has so many days with spend at least.
STRETCH_DAYS = 7


def first_seen(leads: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Each campaign name of landed leads, as written there, with the listed file that brought it first."""
    named = filter_non_empty(leads, "campaign").join(landing_files.select("src_file", "landed_at"), "src_file")
    first = F.min(F.struct("landed_at", "src_file")).alias("first")
    return named.groupBy("campaign").agg(first).select("campaign", "first.*")


@dataclass(frozen=True)
class CampaignKeys:
    """A stored register of campaign numbers below ``root``; a number never changes and is never given twice.

    Every run writes the names it adds to a folder of its own, and then claims the
    next version, a small file that names the folder. Only one run can claim a
    version. One that comes too late numbers its names again behind the others.
    """

    spark: SparkSession
    root: str

    def _read(self, versions: list[str]) -> DataFrame:
        ddl = "campaign string, sk int, registered_at timestamp"
        if not versions:
            return self.spark.createDataFrame([], ddl)
        folders = self.spark.read.text([f"{self.root}/versions/{v}" for v in versions]).collect()
        return self.spark.read.schema(ddl).parquet(*[f"{self.root}/{r[0]}" for r in folders])

    def _versions(self) -> list[str]:
        return [name for name in file_names(self.spark, f"{self.root}/versions") if name.isdigit()]

    def read(self) -> DataFrame:
        """All registered names: ``campaign``, ``sk`` (from 1, without gaps) and ``registered_at``."""
        return self._read(self._versions())

    def register(self, names: DataFrame) -> int:
        """Number the names that the register lacks, by arrival and then by name; returns how many there were.

        ``names`` has one row per ``campaign`` with ``landed_at`` and ``src_file``, see ``first_seen``.
        """
        folder = f"names-{uuid.uuid4().hex}"
        while True:
            versions = self._versions()
            known = self._read(versions)
            new = surrogate_key(names.join(known, "campaign", "left_anti"), ["landed_at", "src_file", "campaign"])
            last = known.agg(F.max("sk")).first()[0] or 0
            rows = new.select("campaign", (F.col("sk") + last).cast("int").alias("sk"), F.col("landed_at").alias("registered_at"))
            rows.write.mode("overwrite").parquet(f"{self.root}/{folder}")
            added = self.spark.read.parquet(f"{self.root}/{folder}").count()
            if not added or write_once(self.spark, f"{self.root}/versions/{len(versions) + 1:08d}", folder):
                return added


def steady_stretches(values: np.ndarray, least: int = STRETCH_DAYS) -> list[int]:
    """Where the best cut of a series into stretches ends each of them.

    A stretch costs the squared distances to its mean, plus the series' variance
    times the logarithm of its length. Of all cuts into stretches of at least
    ``least`` values the cheapest is found; of equal ones, that with the fewest
    stretches and then the earliest cuts.
    """
    n = len(values)
    spread = values.std()
    if n < 2 * least or spread <= 1e-12 * np.abs(values).max():
        return [n]
    scaled = (values - values.mean()) / spread
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (scaled, scaled**2))
    cost = np.full(n + 1, np.inf)
    cost[0] = 0.0
    cuts: list[tuple[int, ...]] = [()] * (n + 1)
    for end in range(least, n + 1):
        starts = np.arange(end - least + 1)
        within = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = cost[starts] + within + math.log(n)
        cost[end] = total.min()
        equal = starts[total <= cost[end] + 1e-9]
        cuts[end] = min(((*cuts[s], end) for s in equal), key=lambda c: (len(c), c))
    return list(cuts[n])


def _stretches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for campaign, days, amounts in zip(frame["campaign"], frame["days"], frame["amounts"], strict=True):
            start = 0
            for number, end in enumerate(steady_stretches(np.asarray(amounts, float)), 1):
                rows.append((campaign, number, days[start], days[end - 1], end - start, float(np.mean(amounts[start:end]))))
                start = end
        yield pd.DataFrame(rows, columns=["campaign", "stretch", "first_dt", "last_dt", "days", "mean_spend"])


def spend_breaks_by_campaign(daily_spend: DataFrame) -> DataFrame:
    """The stretches of days over which each campaign's daily spend keeps its level.

    ``daily_spend`` has one row per ``dt`` and ``campaign`` with ``total_spend``; rows
    without a day or campaign are left out, and days without a row are skipped.
    A campaign is gathered as one row, which holds one amount per calendar day at most.
    """
    known = daily_spend.filter("dt is not null and campaign is not null")
    series = F.array_sort(F.collect_list(F.struct("dt", "total_spend")))
    gathered = known.groupBy("campaign").agg(series.alias("series")).select("campaign", F.col("series.dt").alias("days"), F.col("series.total_spend").alias("amounts"))
    return gathered.mapInPandas(_stretches, "campaign string, stretch int, first_dt date, last_dt date, days bigint, mean_spend double")
