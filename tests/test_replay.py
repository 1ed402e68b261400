"""The derived per-file replay equals actually running the load after every file."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from leadlake.feeds import FEEDS
from leadlake.plans import loads, replay
from leadlake.plans.routes import clean_rows
from leadlake.session import work_root
from leadlake.sources.landing import read_cells, read_landing_files


def _brute_force(spark, cells, log, feed):
    """Run the incremental load once per file, in arrival order, into an empty folder."""
    root = f"{work_root(spark)}/replay-{uuid.uuid4().hex[:8]}"
    files = replay.arrival_order(log, feed).orderBy("arrival").collect()
    for i in range(1, len(files) + 1):
        seen = replay.arrival_order(log, feed).filter(F.col("arrival") <= i).select("src_file")
        loads.incremental_load(spark, cells.join(seen, "src_file", "left_semi"), feed, root)
    if not files:
        return []
    return loads.read_source(spark, root, feed).select(*feed.columns).collect()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(FEEDS))
def test_replay_matches_running_each_load(spark, data_dir, folder, name):
    tables = f"{data_dir}/{folder}"
    feed = FEEDS[name]
    cells = read_cells(spark, tables, feed)
    log = read_landing_files(spark, tables)
    derived = Counter(map(tuple, replay.stored_after_replay(cells, log, feed).collect()))
    actual = Counter(map(tuple, _brute_force(spark, cells, log, feed)))
    assert derived == actual
    clean = Counter(map(tuple, clean_rows(cells, feed).collect()))
    summary = (name, log.filter(F.col("feed") == name).count(), actual.total(), (clean - actual).total())
    assert [tuple(r) for r in replay.replay_summary(cells, log, feed).collect()] == [summary]
