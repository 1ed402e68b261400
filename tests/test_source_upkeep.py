"""Spellings of a name, merged files of stored days and withdrawn landing files, against plain versions."""

from __future__ import annotations

import random
from collections import Counter
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake import jobs
from leadlake.feeds import LEADS
from leadlake.operators.sink import append_partitions
from leadlake.plans import loads, spellings, upkeep
from tests.cells import cells
from tests.compare import diff, rows_of_spark


def one_slip(a: str, b: str) -> bool:
    if min(len(a), len(b)) < 6 or [c for c in a if c in "0123456789"] != [c for c in b if c in "0123456789"]:
        return False
    if len(a) == len(b):
        apart = [i for i in range(len(a)) if a[i] != b[i]]
        swapped = len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]]
        return len(apart) == 1 or swapped
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def grouped(counts: Counter) -> set[tuple]:
    names = list(counts)
    group = {n: {n} for n in names}
    for i, a in enumerate(names):
        for b in names[:i]:
            if group[a] is not group[b] and (a.lower() == b.lower() or one_slip(a.lower(), b.lower())):
                group[a] |= group[b]
                for n in group[a]:
                    group[n] = group[a]
    return {(n, min(group[n], key=lambda m: (-counts[m], m)), counts[n]) for n in names}


def test_main_names_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    names = ["", " ", "short", "shorx", "promo_2024", "promo_2025", "promo_2042", "promo 2024", "prom2o_024", "Promo_2024", "🙂🙂🙂ab🙂", "🙂🙂🙂ba🙂", "x" * 900, "x" * 901, "X" * 450 + "y" + "x" * 449]
    for _ in range(500):
        name = list(rng.choice(["summer", "winter sale", "ab1ab2a", "éàéàéà"]))
        for _ in range(rng.randrange(4)):
            i = rng.randrange(len(name))
            kind = rng.randrange(4)
            if kind == 0:
                name.insert(i, rng.choice("aé1S"))
            elif kind == 1:
                name[i] = rng.choice("aé1S")
            elif kind == 2:
                del name[i]
            else:
                name[i - 1], name[i] = name[i], name[i - 1]
        names.append("".join(name))
    rows = [(n, 0) for n in names for _ in range(rng.randrange(1, 3))] + [(None, 0)]
    want = grouped(Counter(n for n, _ in rows if n is not None))
    assert len({m for _, m, _ in want}) < len(want) - 100
    got = spellings.main_names(spark.createDataFrame(rows, "label string, low int"), "label")
    assert got.columns == ["label", "main_name", "rows"]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert spellings.main_names(spark.createDataFrame([], "label string"), "label").collect() == []


def test_campaign_names_of_leads_and_spend(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        tables = f"{data_dir}/{folder}"
        both = jobs.normalize_leads(spark, tables).select("campaign").union(jobs.normalize_ads_spend(spark, tables).select("campaign"))
        want = grouped(Counter(r[0] for r in both.collect() if r[0] is not None))
        assert sorted(map(tuple, jobs.unify_campaign_names(spark, tables).collect())) == sorted(want)


def lead_rows(day: int, names) -> list[tuple]:
    return [(n, f"2024-01-{day:02}T10:00:00Z", "web", "ads", "a") for n in names]


def load_each(spark, root: str, batches) -> None:
    for rows in batches:
        append_partitions(loads.load_rows(cells(spark, LEADS, rows), LEADS, root), loads.feed_folder(root, LEADS), loads.PARTITIONS)


def test_files_loaded_side_by_side_equal_one_load_after_another(spark, tmp_path, monkeypatch):
    batches = [lead_rows(1, "aab") + lead_rows(2, "c"), lead_rows(1, "ab") + lead_rows(2, "a"), [], lead_rows(3, "d"), lead_rows(1, "e")]
    load_each(spark, f"{tmp_path}/one", batches)
    landed = reduce(DataFrame.unionByName, [cells(spark, LEADS, rows, f"leads/{i}.csv") for i, rows in enumerate(batches)])
    writes = []
    original = loads.append_partitions
    monkeypatch.setattr(loads, "append_partitions", lambda *args, **options: writes.append(1) or original(*args, **options))
    assert loads.append_each_file(spark, landed, LEADS, f"{tmp_path}/all") == 7
    assert len(writes) == 1
    one, together = (loads.read_source(spark, f"{tmp_path}/{name}", LEADS) for name in ("one", "all"))
    assert not diff(rows_of_spark(together), rows_of_spark(one))
    files = [sorted(str(f.parent.relative_to(tmp_path / name)) for f in (tmp_path / name).rglob("*.parquet")) for name in ("one", "all")]
    assert files[0] == files[1] and len(files[0]) == 5


def test_withdrawn_file_leaves_no_trace(spark, tmp_path):
    root = str(tmp_path)
    good = cells(spark, LEADS, lead_rows(2, "ab") + lead_rows(4, "c"), "leads/good.csv")
    # The bad file moves `a` to another day, repeats `c` and brings `d` and `e`, which only it knows.
    bad = cells(spark, LEADS, lead_rows(1, "a") + lead_rows(2, "d") + lead_rows(3, "e") + lead_rows(4, "c"), "leads/bad.csv")
    landed = good.unionByName(bad)
    loads.full_load(landed, LEADS, root)
    quiet = sorted((tmp_path / "leads/y=2024/m=1/d=4").glob("*.parquet"))
    found = upkeep.withdraw_file(spark, landed, LEADS, root, "leads/bad.csv").withColumn("day", F.day("event_date"))
    assert sorted((r["day"], r["removed_rows"], r["added_rows"]) for r in found.collect()) == [(1, 1, 0), (2, 1, 1), (3, 1, 0)]
    want = rows_of_spark(loads.load_rows(good, LEADS, f"{root}/other"))
    assert not diff(rows_of_spark(loads.read_source(spark, root, LEADS)), want)
    assert sorted((tmp_path / "leads/y=2024/m=1/d=4").glob("*.parquet")) == quiet
    assert upkeep.withdraw_file(spark, landed, LEADS, root, "leads/bad.csv").collect() == []
    loads.full_load(landed, LEADS, root)
    assert not diff(rows_of_spark(loads.read_source(spark, root, LEADS)), want)


def test_erasing_a_lead_copies_no_other_rows_aside(spark, tmp_path):
    rows = [(f"L{i % 4000}", f"2024-01-0{1 + i % 5}T09:00:00Z", "web", f"made-up source {i}", "alpha") for i in range(4000)]
    root = str(tmp_path / "source")
    for feed in upkeep.LEAD_FEEDS:
        loads.full_load(cells(spark, feed, rows if feed is LEADS else []), feed, root)
    shared = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))

    def kept_aside():
        return sum(f.stat().st_size for f in shared.rglob("part-*"))

    before = kept_aside()
    assert upkeep.erase_lead(spark, root, "L7")[0] == ("leads", 1, 1)
    assert kept_aside() - before < 20_000
    left = {r["lead_id"] for r in loads.read_source(spark, root, LEADS).collect()}
    assert left == {f"L{i}" for i in range(4000)} - {"L7"}
