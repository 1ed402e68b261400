"""The clean route's key rule against a plain-Python statement of it, on random rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from leadlake.feeds import LEADS
from leadlake.plans.routes import clean_rows
from tests.cells import cells

# Random made-up cells: few distinct keys so they repeat, blanks, padding,
# case variants, junk and impossible times.
KEYS = st.sampled_from(["L1", " L1", "l1", "L2", "", "  ", None])
TIMES = st.sampled_from(
    ["2024-01-01T09:00:00Z", "2024-01-01T08:00:00Z", "2024-02-30T00:00:00Z", "", " ", None, "junk", "2024-01-01 09:00:00"]
)
LABELS = st.sampled_from(["web", " Web ", "CHAT", "", None, "\tweb"])
SOURCES = st.sampled_from(["ads", " ", "", None, "Ads"])
CAMPAIGNS = st.sampled_from(["alpha", "Alpha", " alpha", "", None])
ROW = st.tuples(KEYS, TIMES, LABELS, SOURCES, CAMPAIGNS)


def _strict_time(text):
    if text is None or text == "":
        return "empty"
    try:
        if len(text) != 20 or text[10] != "T" or not text.endswith("Z"):
            return None
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None


def _expected(rows):
    def clean(v):
        if v is None or v == "":
            return None
        v = v.strip(" ")
        return v or None

    kept = []
    for key, time, channel, source, campaign in rows:
        parsed = _strict_time(time)
        if parsed is None:
            continue
        channel = clean(channel)
        kept.append(
            (
                clean(key),
                None if parsed == "empty" else parsed,
                channel.lower() if channel else None,
                clean(source) or "Unknown",
                clean(campaign),
            )
        )

    def order(r):
        return tuple((v is None, v if v is not None else "") for v in r[1:])

    best = {}
    for r in kept:
        if r[0] not in best or order(r) < order(best[r[0]]):
            best[r[0]] = r
    return sorted((r for r in best.values() if r[1] is not None), key=repr)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, max_size=12))
def test_clean_leads_match_the_rule(spark, rows):
    got = sorted(map(tuple, clean_rows(cells(spark, LEADS, rows), LEADS).collect()), key=repr)
    assert got == _expected(rows)
