"""Contacts, channels, active leads, waits for a booking, campaign keys and spend levels against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from leadlake.plans import campaigns, contacts, loads

START = dt.datetime(2025, 1, 1)
BOOKING = "booking_id string, lead_id string, booked_ts timestamp"
MESSAGE = "msg_id string, lead_id string, channel string, msg_ts timestamp, from_side string"


def made_up_contacts(seed: int):
    """Random bookings and messages of few leads, with ties, gaps of days, and missing ids, leads and channels."""
    rng = random.Random(seed)

    def time():
        return START + dt.timedelta(minutes=30 * rng.choice([rng.randrange(8), rng.randrange(900)]))

    messages = [(f"M{i:03}", rng.choice(["a", "a", "a", "b", "c", None]), rng.choice(["web", "chat", "sms", None]), time(), rng.choice(["lead", "agent", "Lead", None])) for i in range(300)]
    messages.append((None, "a", "email", messages[0][3], "lead"))
    bookings = [(f"B{i:03}", rng.choice(["a", "b", "d", None]), time()) for i in range(60)]
    return bookings, messages


def in_order(message):
    return message[3], message[0] is None, message[0] or ""


def test_last_contact_equals_a_search_of_all_messages(spark):
    bookings, messages = made_up_contacts(1)
    want = []
    for name, lead, at in bookings:
        earlier = [m for m in messages if lead is not None and m[1] == lead and m[3] <= at]
        last = max(earlier, key=in_order, default=None)
        want.append((name, lead, at, *((last[0], last[2], last[4], int((at - last[3]).total_seconds())) if last else [None] * 4)))
    found = contacts.last_contact_before_booking(spark.createDataFrame(bookings, BOOKING), spark.createDataFrame(messages, MESSAGE))
    assert sorted(map(tuple, found.collect())) == want


def chance_to_book(paths, without=None):
    """The chance by following the chain for many steps."""
    states = sorted({c for path, _ in paths for c in path})
    n = len(states)
    chain = np.zeros((n + 3, n + 3))
    for path, booked in paths:
        places = [n, *map(states.index, path), n + 1 if booked else n + 2]
        for a, b in itertools.pairwise(places):
            chain[a, b] += 1
    chain[n + 1, n + 1] = chain[n + 2, n + 2] = 1
    chain /= chain.sum(axis=1, keepdims=True)
    if without is not None:
        i = states.index(without)
        chain[:, n + 2] += chain[:, i]
        chain[:, i] = 0
    return np.linalg.matrix_power(chain, 100_000)[n, n + 1]


def test_attribution_equals_following_the_chain(spark):
    bookings, messages = made_up_contacts(2)
    messages = [(m, f"{lead}{i % 9}" if lead else lead, *rest) for i, (m, lead, *rest) in enumerate(messages)]
    bookings = [(b, f"{lead}{i % 5}" if lead else lead, at) for i, (b, lead, at) in enumerate(bookings)]
    first = {}
    for _, lead, at in bookings:
        if lead:
            first[lead] = min(at, first.get(lead, at))
    paths = []
    for lead in {m[1] for m in messages if m[1]}:
        path = [m[2] for m in sorted(messages, key=in_order) if m[1] == lead and m[2] and m[3] <= first.get(lead, m[3])]
        if path:
            paths.append((path, lead in first))
    whole = chance_to_book(paths)
    assert 0 < whole < 1
    effects = {c: 1 - chance_to_book(paths, c) / whole for c in ("chat", "email", "sms", "web") if any(c in p for p, _ in paths)}
    found = contacts.channel_attribution(spark.createDataFrame(messages, MESSAGE), spark.createDataFrame(bookings, BOOKING)).collect()
    assert {r["channel"]: r["touches"] for r in found} == {c: sum(p.count(c) for p, _ in paths) for c in effects}
    for row in found:
        assert row["effect"] == pytest.approx(effects[row["channel"]], abs=1e-9)
        assert row["share"] == pytest.approx(effects[row["channel"]] / sum(effects.values()), abs=1e-9)
    nobody = contacts.channel_attribution(spark.createDataFrame(messages, MESSAGE), spark.createDataFrame([], BOOKING)).collect()
    assert len(nobody) == 4 and all(r["effect"] is None and r["share"] is None for r in nobody)
    assert contacts.channel_attribution(spark.createDataFrame([], MESSAGE), spark.createDataFrame([], BOOKING)).collect() == []


def test_active_leads_of_any_range(spark, tmp_path):
    rng = random.Random(3)
    rows = [(str(i), rng.choice([f"L{rng.randrange(6000)}", None]), rng.choice(["web", None]), START + dt.timedelta(days=rng.choice([0, 1, 6, 7, 20, 40])), rng.choice(["lead", "LEAD", "agent"])) for i in range(30_000)]
    contacts.store_active_leads(spark.createDataFrame(rows, MESSAGE), str(tmp_path / "active"))
    active = {(at.date(), channel, lead) for _, lead, channel, at, side in rows if lead and side != "agent"}
    got = contacts.active_leads_trailing(spark, str(tmp_path / "active")).collect()
    assert {(r["dt"], r["channel"]) for r in got} == {(day, channel) for day, channel, _ in active} and len(got) == 12
    for row in got:
        for days in (1, 7, 30):
            exact = len({lead for day, channel, lead in active if channel == row["channel"] and 0 <= (row["dt"] - day).days < days})
            assert row[f"leads_{days}d"] == pytest.approx(exact, rel=0.05)


def test_time_to_booking_matches_a_worked_table(spark):
    # Five web leads: two book on day 1, one on day 3; one is watched for 2 days and one for 5.
    def day(n):
        return START + dt.timedelta(days=n)

    leads = [("a", "web", day(0)), ("b", "web", day(0)), ("c", "web", day(0)), ("d", "web", day(3)), ("e", "web", day(0)), ("f", None, day(1)), (None, "web", day(0))]
    bookings = [("1", "a", day(1.5)), ("2", "a", day(4)), ("3", "b", day(1)), ("4", "c", day(3)), ("5", "f", day(0)), ("6", "x", day(5))]
    found = contacts.time_to_booking_curve(spark.createDataFrame(leads, "lead_id string, channel string, created_at timestamp"), spark.createDataFrame(bookings, BOOKING))
    rows = [tuple(r) for r in found.orderBy("day").collect()]
    assert [r[:4] for r in rows] == [("web", 1, 5, 2), ("web", 3, 2, 1)]
    assert [r[4] for r in rows] == pytest.approx([0.6, 0.3])


def test_campaign_keys_never_change(spark, tmp_path):
    keys = campaigns.CampaignKeys(spark, str(tmp_path))
    ddl = "campaign string, landed_at timestamp, src_file string"
    first = [("b", START, "1"), ("a", START, "1"), ("é", START, "1"), ("z", START, "0")]
    assert keys.register(spark.createDataFrame(first, ddl)) == 4
    assert {r["campaign"]: r["sk"] for r in keys.read().collect()} == {"z": 1, "a": 2, "b": 3, "é": 4}
    assert keys.register(spark.createDataFrame(first, ddl)) == 0
    # Three runs at once, with names in common.
    batches = [[(f"n{i}", START, "2") for i in range(k, k + 10)] for k in (0, 5, 10)]
    with ThreadPoolExecutor(3) as pool:
        added = list(pool.map(lambda rows: keys.register(spark.createDataFrame(rows, ddl)), batches))
    found = {r["campaign"]: r["sk"] for r in keys.read().collect()}
    assert sum(added) == 20 and sorted(found.values()) == list(range(1, 25))
    assert keys.read().count() == 24 and {c: found[c] for c in "zabé"} == {"z": 1, "a": 2, "b": 3, "é": 4}


def every_cut(n, least):
    if n >= least:
        yield (n,)
    for last in range(least, n - least + 1):
        for cut in every_cut(last, least):
            yield (*cut, n)


@pytest.mark.parametrize("seed", range(12))
def test_stretches_equal_an_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    values = rng.normal(size=int(rng.integers(1, 26))).round(1)
    values[len(values) // 2 :] += rng.choice([0, 2, 5])

    def cost(cut):
        parts = [values[a:b] for a, b in itertools.pairwise((0, *cut))]
        return sum(((p - p.mean()) ** 2).sum() for p in parts) + np.log(len(values)) * values.var() * len(parts)

    cuts = list(every_cut(len(values), 3)) if len(values) >= 6 else [(len(values),)]
    found = campaigns.steady_stretches(values, 3)
    assert cost(found) == pytest.approx(min(map(cost, cuts))) and tuple(found) in cuts
    assert campaigns.steady_stretches(values * 1000, 3) == found
    assert campaigns.steady_stretches(np.full(30, 0.1)) == [30]
