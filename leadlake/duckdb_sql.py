"""What the jobs return, stated as DuckDB SQL over the landed tables.

The tables (``lead_rows``, ``message_rows``, ``booking_rows``, ``spend_rows``,
``landing_files``) are expected as views under their names. Each statement is
an independent restatement of a job's rules in plain SQL - window-function
de-duplication, string parsing with ``strptime`` - and the test suite
compares the Spark job with it. Shared pieces are composed from the
fragments below.
"""

from __future__ import annotations

from leadlake.feeds import FEEDS


def _strict_ts(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z') "
        f"THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%SZ') END"
    )


def _strict_date(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
    )


def _strict_dec(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '-?\\d+(\\.\\d+)?([eE][+-]?\\d+)?') THEN TRY_CAST({c} AS DOUBLE) END"


def _lenient_dec(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}), '[+-]?\\d+(\\.\\d+)?([eE][+-]?\\d+)?') "
        f"THEN TRY_CAST(trim({c}) AS DOUBLE) END"
    )


_TS_RE = (
    "^(\\d{4})-(\\d{2})-(\\d{2})(?:[T ]([01]\\d|2[0-3]):([0-5]\\d)(?::([0-5]\\d)(?:\\.(\\d+))?)?)?"
    "(Z|[+-](?:0\\d|1[0-7]):[0-5]\\d|[+-]18:00)?$"
)


def _lenient_ts(c: str) -> str:
    t = f"trim({c})"

    def g(i: int) -> str:
        return f"regexp_extract({t}, '{_TS_RE}', {i})"

    local = (
        f"try_strptime({g(1)} || '-' || {g(2)} || '-' || {g(3)} || ' ' || coalesce(nullif({g(4)}, ''), '00') || ':' "
        f"|| coalesce(nullif({g(5)}, ''), '00') || ':' || coalesce(nullif({g(6)}, ''), '00') || '.' "
        f"|| rpad({g(7)} || '000000', 6, '0'), '%Y-%m-%d %H:%M:%S.%f')"
    )
    zone = g(8)
    offset = (
        f"CASE WHEN {zone} IN ('', 'Z') THEN 0 ELSE (CASE WHEN left({zone}, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({zone}, 2, 2) AS INTEGER) * 60 + CAST(substr({zone}, 5, 2) AS INTEGER)) END"
    )
    return f"CASE WHEN regexp_full_match({t}, '{_TS_RE}') THEN {local} - to_minutes(CAST({offset} AS BIGINT)) END"


def _leading_date(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches(trim({c}), '^\\d{{4}}-\\d{{2}}-\\d{{2}}($|[T ])') "
        f"THEN CAST(try_strptime(substr(trim({c}), 1, 10), '%Y-%m-%d') AS DATE) END"
    )


def _empty(c: str) -> str:
    return f"({c} IS NULL OR {c} = '')"


def _calendar(day: str) -> str:
    return (
        f"{day} AS event_date, CAST(year({day}) AS INTEGER) AS y, CAST(month({day}) AS INTEGER) AS m, "
        f"CAST(day({day}) AS INTEGER) AS d"
    )


# Strictly scanned feeds: declared types, malformed rows dropped, '' as NULL.
STRICT_LEADS = f"""
SELECT nullif(lead_id, '') AS lead_id, {_strict_ts('created_at')} AS created_at,
       nullif(channel, '') AS channel, nullif(source, '') AS source, nullif(campaign, '') AS campaign
FROM lead_rows WHERE {_empty('created_at')} OR ({_strict_ts('created_at')}) IS NOT NULL
"""
STRICT_MESSAGES = f"""
SELECT nullif(msg_id, '') AS msg_id, nullif(lead_id, '') AS lead_id, nullif(channel, '') AS channel,
       {_strict_ts('msg_ts')} AS msg_ts, nullif(from_side, '') AS from_side
FROM message_rows WHERE {_empty('msg_ts')} OR ({_strict_ts('msg_ts')}) IS NOT NULL
"""
STRICT_APPOINTMENTS = f"""
SELECT nullif(booking_id, '') AS booking_id, nullif(lead_id, '') AS lead_id, {_strict_ts('booked_ts')} AS booked_ts,
       nullif(status, '') AS status, nullif(service, '') AS service, {_strict_dec('revenue')} AS revenue
FROM booking_rows
WHERE ({_empty('booked_ts')} OR ({_strict_ts('booked_ts')}) IS NOT NULL)
  AND ({_empty('revenue')} OR ({_strict_dec('revenue')}) IS NOT NULL)
"""
STRICT_ADS_SPEND = f"""
SELECT nullif(campaign, '') AS campaign, {_strict_date('dt')} AS dt, {_strict_dec('spend')} AS spend
FROM spend_rows
WHERE ({_empty('dt')} OR ({_strict_date('dt')}) IS NOT NULL)
  AND ({_empty('spend')} OR ({_strict_dec('spend')}) IS NOT NULL)
"""


def _tb(c: str) -> str:
    return f"nullif(trim({c}), '')"


# Cleaned feeds: trimmed, labels lower-cased, one row per key, NULL times dropped after.
NORMALIZE_LEADS = f"""
WITH t AS (
  SELECT {_tb('lead_id')} AS lead_id, created_at, lower({_tb('channel')}) AS channel,
         coalesce({_tb('source')}, 'Unknown') AS source, {_tb('campaign')} AS campaign
  FROM ({STRICT_LEADS})),
r AS (SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY created_at ASC NULLS LAST,
        channel ASC NULLS LAST, source ASC NULLS LAST, campaign ASC NULLS LAST) AS rn FROM t)
SELECT lead_id, created_at, channel, source, campaign FROM r WHERE rn = 1 AND created_at IS NOT NULL
"""
NORMALIZE_MESSAGES = f"""
WITH t AS (
  SELECT {_tb('msg_id')} AS msg_id, {_tb('lead_id')} AS lead_id, lower({_tb('channel')}) AS channel,
         msg_ts, {_tb('from_side')} AS from_side
  FROM ({STRICT_MESSAGES})),
r AS (SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY msg_ts ASC NULLS LAST,
        lead_id ASC NULLS LAST, channel ASC NULLS LAST, from_side ASC NULLS LAST) AS rn FROM t)
SELECT msg_id, lead_id, channel, msg_ts, from_side FROM r WHERE rn = 1 AND msg_ts IS NOT NULL
"""
NORMALIZE_APPOINTMENTS = f"""
WITH t AS (
  SELECT {_tb('booking_id')} AS booking_id, {_tb('lead_id')} AS lead_id, booked_ts,
         {_tb('status')} AS status, {_tb('service')} AS service, revenue
  FROM ({STRICT_APPOINTMENTS})),
r AS (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY booked_ts ASC NULLS LAST,
        lead_id ASC NULLS LAST, status ASC NULLS LAST, service ASC NULLS LAST, revenue ASC NULLS LAST) AS rn FROM t)
SELECT booking_id, lead_id, booked_ts, status, service, revenue FROM r WHERE rn = 1 AND booked_ts IS NOT NULL
"""
NORMALIZE_ADS_SPEND = f"""
WITH t AS (SELECT {_tb('campaign')} AS campaign, dt, spend FROM ({STRICT_ADS_SPEND})),
r AS (SELECT *, row_number() OVER (PARTITION BY campaign, dt ORDER BY spend ASC NULLS LAST) AS rn FROM t)
SELECT campaign, dt, spend FROM r WHERE rn = 1 AND dt IS NOT NULL
"""
ADD_CALENDAR_COLUMNS = f"""
SELECT *, {_calendar('CAST(created_at AS DATE)')} FROM ({NORMALIZE_LEADS})
"""

# Typed route: every row, lenient types, calendar columns.
SOURCE_TYPED_LEADS = f"""
SELECT *, {_calendar('CAST(created_at AS DATE)')} FROM (
  SELECT nullif(lead_id, '') AS lead_id, {_lenient_ts("nullif(created_at, '')")} AS created_at,
         nullif(channel, '') AS channel, nullif(source, '') AS source, nullif(campaign, '') AS campaign
  FROM lead_rows)
"""
SOURCE_TYPED_MESSAGES = f"""
SELECT *, {_calendar('CAST(msg_ts AS DATE)')} FROM (
  SELECT nullif(msg_id, '') AS msg_id, nullif(lead_id, '') AS lead_id, nullif(channel, '') AS channel,
         {_lenient_ts("nullif(msg_ts, '')")} AS msg_ts, nullif(from_side, '') AS from_side
  FROM message_rows)
"""
SOURCE_TYPED_APPOINTMENTS = f"""
SELECT *, {_calendar('CAST(booked_ts AS DATE)')} FROM (
  SELECT nullif(booking_id, '') AS booking_id, nullif(lead_id, '') AS lead_id,
         {_lenient_ts("nullif(booked_ts, '')")} AS booked_ts, nullif(status, '') AS status,
         nullif(service, '') AS service, {_lenient_dec("nullif(revenue, '')")} AS revenue
  FROM booking_rows)
"""
SOURCE_TYPED_ADS_SPEND = f"""
SELECT *, {_calendar('dt')} FROM (
  SELECT nullif(campaign, '') AS campaign, {_leading_date("nullif(dt, '')")} AS dt,
         {_lenient_dec("nullif(spend, '')")} AS spend
  FROM spend_rows)
"""

MALFORMED_ROWS_REPORT = f"""
SELECT feed, src_file, count(*) AS rows FROM (
  SELECT 'leads' AS feed, src_file FROM lead_rows
   WHERE NOT ({_empty('created_at')} OR ({_strict_ts('created_at')}) IS NOT NULL)
  UNION ALL SELECT 'messages', src_file FROM message_rows
   WHERE NOT ({_empty('msg_ts')} OR ({_strict_ts('msg_ts')}) IS NOT NULL)
  UNION ALL SELECT 'appointments', src_file FROM booking_rows
   WHERE NOT (({_empty('booked_ts')} OR ({_strict_ts('booked_ts')}) IS NOT NULL)
          AND ({_empty('revenue')} OR ({_strict_dec('revenue')}) IS NOT NULL))
  UNION ALL SELECT 'ads_spend', src_file FROM spend_rows
   WHERE NOT (({_empty('dt')} OR ({_strict_date('dt')}) IS NOT NULL)
          AND ({_empty('spend')} OR ({_strict_dec('spend')}) IS NOT NULL))
) GROUP BY feed, src_file
"""

D_CAMPAIGN = f"SELECT DISTINCT campaign FROM ({SOURCE_TYPED_LEADS}) WHERE campaign IS NOT NULL AND campaign <> ''"
F_INTERACTIONS = f"SELECT lead_id, created_at, channel, source, campaign, event_date FROM ({SOURCE_TYPED_LEADS})"
F_BOOKINGS = (
    "SELECT booking_id, lead_id, status, service, revenue, booked_ts, event_date "
    f"FROM ({SOURCE_TYPED_APPOINTMENTS})"
)
F_MESSAGES = (
    "SELECT msg_id AS message_id, lead_id, channel, msg_ts AS message_ts, from_side, event_date AS message_date "
    f"FROM ({SOURCE_TYPED_MESSAGES})"
)
F_AD_SPEND = (
    "SELECT campaign, CAST(NULL AS VARCHAR) AS channel, spend AS spend_amount, CAST(NULL AS VARCHAR) AS currency, "
    f"CAST(dt AS TIMESTAMP) AS spend_date_ts, dt AS spend_date FROM ({SOURCE_TYPED_ADS_SPEND}) WHERE spend > 0"
)
DIM_CAMPAIGN = (
    "SELECT campaign, CAST(row_number() OVER (ORDER BY campaign) AS INTEGER) AS sk "
    f"FROM (SELECT DISTINCT campaign FROM ({D_CAMPAIGN}) WHERE campaign IS NOT NULL AND campaign <> '')"
)
FACT_DAILY_BOOKINGS = (
    "SELECT event_date AS dt, count(*) AS total_bookings, sum(revenue) AS total_revenue "
    f"FROM ({F_BOOKINGS}) GROUP BY event_date"
)
FACT_CHANNEL_MESSAGES = (
    "SELECT message_date AS dt, channel, from_side, count(*) AS total_messages "
    f"FROM ({F_MESSAGES}) GROUP BY message_date, channel, from_side"
)
FACT_DAILY_SPEND = (
    f"SELECT spend_date AS dt, campaign, sum(spend_amount) AS total_spend FROM ({F_AD_SPEND}) GROUP BY spend_date, campaign"
)
CONSUMPTION_CONSISTENCY_CHECK = f"""
SELECT check_name, expected, actual, expected = actual AS ok FROM (
  SELECT 'bookings' AS check_name, (SELECT count(*) FROM ({F_BOOKINGS})) AS expected,
         (SELECT coalesce(sum(total_bookings), 0) FROM ({FACT_DAILY_BOOKINGS})) AS actual
  UNION ALL SELECT 'messages', (SELECT count(*) FROM ({F_MESSAGES})),
         (SELECT coalesce(sum(total_messages), 0) FROM ({FACT_CHANNEL_MESSAGES}))
  UNION ALL SELECT 'spend', (SELECT count(*) FROM (SELECT DISTINCT spend_date, campaign FROM ({F_AD_SPEND}))),
         (SELECT count(*) FROM ({FACT_DAILY_SPEND}))
  UNION ALL SELECT 'campaigns', (SELECT count(*) FROM ({D_CAMPAIGN})),
         (SELECT coalesce(max(sk), 0) FROM ({DIM_CAMPAIGN})))
"""

TRIM_BLANK_TO_NULL = (
    f"SELECT {_tb('src_file')} AS src_file, {_tb('msg_id')} AS msg_id, {_tb('lead_id')} AS lead_id, "
    f"{_tb('channel')} AS channel, {_tb('msg_ts')} AS msg_ts, {_tb('from_side')} AS from_side FROM message_rows"
)
LOWERCASE_CHANNEL = "SELECT src_file, lead_id, created_at, lower(channel) AS channel, source, campaign FROM lead_rows"
FILL_DEFAULT_SOURCE = (
    f"SELECT src_file, {_tb('lead_id')} AS lead_id, coalesce({_tb('source')}, 'Unknown') AS source FROM lead_rows"
)
LENIENT_CAST_REVENUE = (
    f"SELECT src_file, booking_id, revenue AS revenue_text, {_lenient_dec('revenue')} AS revenue FROM booking_rows"
)
DROP_NULL_EVENT_TIME = f"SELECT * FROM ({SOURCE_TYPED_APPOINTMENTS}) WHERE booked_ts IS NOT NULL"
FILTER_NON_EMPTY_CAMPAIGN = "SELECT * FROM lead_rows WHERE campaign IS NOT NULL AND campaign <> ''"
FILTER_POSITIVE_SPEND = f"SELECT * FROM ({SOURCE_TYPED_ADS_SPEND}) WHERE spend > 0"
DEDUP_MESSAGES_BY_KEY = f"""
SELECT msg_id, lead_id, channel, msg_ts, from_side, event_date, y, m, d FROM (
  SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY msg_ts ASC NULLS LAST, lead_id ASC NULLS LAST,
         channel ASC NULLS LAST, from_side ASC NULLS LAST) AS rn FROM ({SOURCE_TYPED_MESSAGES})) WHERE rn = 1
"""
DEDUP_SPEND_BY_CAMPAIGN_DAY = f"""
SELECT campaign, dt, spend FROM (
  SELECT *, row_number() OVER (PARTITION BY campaign, dt ORDER BY spend ASC NULLS LAST) AS rn
  FROM ({SOURCE_TYPED_ADS_SPEND})) WHERE rn = 1
"""
DISTINCT_CAMPAIGNS = "SELECT DISTINCT campaign FROM lead_rows"


def _report_from_clean(spend: str, leads: str, messages: str) -> str:
    return f"""
WITH s AS (SELECT dt, campaign, sum(spend) AS total_spend FROM ({spend}) GROUP BY dt, campaign),
l AS (SELECT CAST(created_at AS DATE) AS dt, campaign, count(*) AS leads FROM ({leads}) GROUP BY 1, 2),
m AS (SELECT CAST(msg_ts AS DATE) AS dt, count(*) AS messages FROM ({messages}) GROUP BY 1)
SELECT s.dt, s.campaign, s.total_spend, coalesce(l.leads, 0) AS leads, coalesce(m.messages, 0) AS messages
FROM s LEFT JOIN l ON l.dt = s.dt AND l.campaign = s.campaign LEFT JOIN m ON m.dt = s.dt
ORDER BY s.dt ASC NULLS FIRST, s.campaign ASC NULLS FIRST
"""


DAILY_SUMMARY_CLEAN = _report_from_clean(NORMALIZE_ADS_SPEND, NORMALIZE_LEADS, NORMALIZE_MESSAGES)

CAMPAIGN_COVERAGE = f"""
WITH l AS (SELECT campaign, count(*) AS n FROM ({NORMALIZE_LEADS}) WHERE campaign IS NOT NULL GROUP BY campaign),
s AS (SELECT campaign, count(*) AS n FROM ({NORMALIZE_ADS_SPEND}) WHERE campaign IS NOT NULL GROUP BY campaign)
SELECT coalesce(l.campaign, s.campaign) AS campaign, l.n IS NOT NULL AS has_leads, s.n IS NOT NULL AS has_spend,
       coalesce(l.n, 0) AS lead_rows, coalesce(s.n, 0) AS spend_rows
FROM l FULL OUTER JOIN s ON l.campaign = s.campaign WHERE l.n IS NULL OR s.n IS NULL
"""

FEED_ROW_COUNTS = f"""
SELECT 'leads' AS feed, (SELECT count(*) FROM lead_rows) AS landing_rows,
       (SELECT count(*) FROM ({STRICT_LEADS})) AS scanned_rows, (SELECT count(*) FROM ({NORMALIZE_LEADS})) AS clean_rows
UNION ALL SELECT 'messages', (SELECT count(*) FROM message_rows), (SELECT count(*) FROM ({STRICT_MESSAGES})),
       (SELECT count(*) FROM ({NORMALIZE_MESSAGES}))
UNION ALL SELECT 'appointments', (SELECT count(*) FROM booking_rows), (SELECT count(*) FROM ({STRICT_APPOINTMENTS})),
       (SELECT count(*) FROM ({NORMALIZE_APPOINTMENTS}))
UNION ALL SELECT 'ads_spend', (SELECT count(*) FROM spend_rows), (SELECT count(*) FROM ({STRICT_ADS_SPEND})),
       (SELECT count(*) FROM ({NORMALIZE_ADS_SPEND}))
"""


def _dup(feed: str, strict: str, keys: str, cols: str) -> str:
    return f"""SELECT '{feed}' AS feed,
  (SELECT count(*) FROM (SELECT {keys} FROM ({strict}) GROUP BY ALL HAVING count(*) > 1)) AS repeated_keys,
  (SELECT count(*) FROM ({strict})) - (SELECT count(*) FROM (SELECT {keys} FROM ({strict}) GROUP BY ALL)) AS extra_rows,
  (SELECT count(*) FROM ({strict})) - (SELECT count(*) FROM (SELECT {cols} FROM ({strict}) GROUP BY ALL)) AS exact_repeats"""


DUPLICATE_KEY_REPORT = " UNION ALL ".join(
    [
        _dup("leads", STRICT_LEADS, _tb("lead_id"), "lead_id, created_at, channel, source, campaign"),
        _dup("messages", STRICT_MESSAGES, _tb("msg_id"), "msg_id, lead_id, channel, msg_ts, from_side"),
        _dup(
            "appointments",
            STRICT_APPOINTMENTS,
            _tb("booking_id"),
            "booking_id, lead_id, booked_ts, status, service, revenue",
        ),
        _dup("ads_spend", STRICT_ADS_SPEND, f"{_tb('campaign')}, dt", "campaign, dt, spend"),
    ]
)

_COUNTS = {
    "leads": NORMALIZE_LEADS,
    "messages": NORMALIZE_MESSAGES,
    "appointments": NORMALIZE_APPOINTMENTS,
    "ads_spend": NORMALIZE_ADS_SPEND,
}
INGEST_FULL_LOAD = " UNION ALL ".join(f"SELECT '{f}' AS feed, count(*) AS rows FROM ({q})" for f, q in _COUNTS.items())
PARQUET_SCAN_ROUND_TRIP = f"SELECT *, {_calendar('CAST(booked_ts AS DATE)')} FROM ({NORMALIZE_APPOINTMENTS})"
REBUILD_TABLE = F_BOOKINGS
OVERWRITE_TABLE_BY_POSITION = DIM_CAMPAIGN
KPI_PREVIEW = f"SELECT * FROM ({FACT_DAILY_BOOKINGS}) ORDER BY dt ASC NULLS FIRST"

_TYPED_COUNTS = {
    "leads_pq": SOURCE_TYPED_LEADS,
    "messages_pq": SOURCE_TYPED_MESSAGES,
    "appointments_pq": SOURCE_TYPED_APPOINTMENTS,
    "ads_spend_pq": SOURCE_TYPED_ADS_SPEND,
}
BUILD_SOURCE_TYPED = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, count(*) FILTER (WHERE event_date IS NULL) AS null_date_rows "
    f"FROM ({q})"
    for t, q in _TYPED_COUNTS.items()
)
BUILD_CURATED_LAYER = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM ({q})"
    for t, q in {
        "d_campaign": D_CAMPAIGN,
        "f_interactions": F_INTERACTIONS,
        "f_bookings": F_BOOKINGS,
        "f_messages": F_MESSAGES,
        "f_ad_spend": F_AD_SPEND,
    }.items()
)
BUILD_CONSUMPTION_LAYER = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM ({q})"
    for t, q in {
        "dim_campaign": DIM_CAMPAIGN,
        "fact_daily_bookings": FACT_DAILY_BOOKINGS,
        "fact_channel_messages": FACT_CHANNEL_MESSAGES,
        "fact_daily_spend": FACT_DAILY_SPEND,
    }.items()
)


def _source_partitions(table: str, normalized: str, day: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, count(DISTINCT {day}) AS partitions, count(*) AS rows FROM ({normalized})"
    )


REGISTER_SOURCE_TABLES = " UNION ALL ".join(
    [
        _source_partitions("leads_src", NORMALIZE_LEADS, "CAST(created_at AS DATE)"),
        _source_partitions("messages_src", NORMALIZE_MESSAGES, "CAST(msg_ts AS DATE)"),
        _source_partitions("appointments_src", NORMALIZE_APPOINTMENTS, "CAST(booked_ts AS DATE)"),
        _source_partitions("ads_spend_src", NORMALIZE_ADS_SPEND, "dt"),
    ]
)
SCHEDULED_INGEST_RUN = f"SELECT table_name, rows FROM ({REGISTER_SOURCE_TABLES})"

# The incremental scenarios: run 1 sees the files landed before the cutoff.
_CUTOFF = "TIMESTAMPTZ '2025-02-15 00:00:00+00'"


def _first_run(table: str) -> str:
    return (
        f"(SELECT * FROM {table} WHERE src_file IN "
        f"(SELECT src_file FROM landing_files WHERE landed_at < {_CUTOFF}))"
    )


def _later_run(table: str) -> str:
    return (
        f"(SELECT * FROM {table} WHERE src_file IN "
        f"(SELECT src_file FROM landing_files WHERE landed_at >= {_CUTOFF}))"
    )


def _on(sql: str, table: str, rows: str) -> str:
    """A statement over ``table`` rewritten to read ``rows`` instead."""
    return sql.replace(f"FROM {table}\n", f"FROM {rows}\n").replace(f"FROM {table} ", f"FROM {rows} ")


_FEEDS = {
    "leads": ("lead_rows", NORMALIZE_LEADS, "created_at"),
    "messages": ("message_rows", NORMALIZE_MESSAGES, "msg_ts"),
    "appointments": ("booking_rows", NORMALIZE_APPOINTMENTS, "booked_ts"),
    "ads_spend": ("spend_rows", NORMALIZE_ADS_SPEND, "CAST(dt AS TIMESTAMP)"),
}


def _increment(feed: str) -> str:
    table, normalized, event = _FEEDS[feed]
    first = _on(normalized, table, _first_run(table))
    return f"""SELECT '{feed}' AS feed, 1 AS run, count(*) AS rows FROM ({first})
UNION ALL SELECT '{feed}', 2, count(*) FROM ({normalized}) AS a
  WHERE (SELECT max({event}) FROM ({first})) IS NULL OR {event} > (SELECT max({event}) FROM ({first}))"""


INGEST_INCREMENTAL_LOAD = " UNION ALL ".join(_increment(f) for f in _FEEDS)
HIGH_WATERMARK = " UNION ALL ".join(
    f"SELECT '{f}' AS feed, max({e}) AS mark FROM ({_on(q, t, _first_run(t))})" for f, (t, q, e) in _FEEDS.items()
)
FILTER_AFTER_WATERMARK = f"""
SELECT * FROM ({NORMALIZE_LEADS}) AS a
WHERE (SELECT max(created_at) FROM ({_on(NORMALIZE_LEADS, 'lead_rows', _first_run('lead_rows'))})) IS NULL
   OR created_at > (SELECT max(created_at) FROM ({_on(NORMALIZE_LEADS, 'lead_rows', _first_run('lead_rows'))}))
"""


def _late(feed: str) -> str:
    table, normalized, event = _FEEDS[feed]
    first = _on(normalized, table, _first_run(table))
    return f"""SELECT '{feed}' AS feed, CAST({event} AS DATE) AS event_date, count(*) AS rows
FROM (SELECT * FROM ({normalized}) EXCEPT SELECT * FROM ({first})) AS x
WHERE {event} <= (SELECT max({event}) FROM ({first})) GROUP BY 2"""


LATE_ROWS_SKIPPED = " UNION ALL ".join(_late(f) for f in _FEEDS)

INGEST_RESTART_AFTER_STOP = " UNION ALL ".join(
    f"SELECT feed, sum(rows) AS stored FROM ({_increment(f)}) GROUP BY feed" for f in _FEEDS
)

_LEADS_CAL = f"SELECT *, {_calendar('CAST(created_at AS DATE)')} FROM ({{q}})"
OVERWRITE_PARTITIONS_REPLAY = f"""
WITH a AS ({_LEADS_CAL.format(q=_on(NORMALIZE_LEADS, 'lead_rows', _first_run('lead_rows')))}),
b AS ({_LEADS_CAL.format(q=_on(NORMALIZE_LEADS, 'lead_rows', _later_run('lead_rows')))})
SELECT * FROM b UNION ALL SELECT * FROM a WHERE (y, m, d) NOT IN (SELECT (y, m, d) FROM b)
"""
APPEND_PARTITIONS = f"""
SELECT * FROM ({_LEADS_CAL.format(q=_on(NORMALIZE_LEADS, 'lead_rows', _first_run('lead_rows')))})
UNION ALL SELECT * FROM ({_LEADS_CAL.format(q=_on(NORMALIZE_LEADS, 'lead_rows', _later_run('lead_rows')))})
"""


def _stored(feed: str) -> str:
    """Rows two incremental runs leave in a feed's source table."""
    table, normalized, event = _FEEDS[feed]
    first = _on(normalized, table, _first_run(table))
    return f"""SELECT * FROM ({first}) UNION ALL SELECT * FROM ({normalized}) AS a
  WHERE (SELECT max({event}) FROM ({first})) IS NULL OR {event} > (SELECT max({event}) FROM ({first}))"""


DAILY_SUMMARY_INCREMENTAL = _report_from_clean(_stored("ads_spend"), _stored("leads"), _stored("messages"))

EXPORT_DELIMITED = f"""
SELECT CASE WHEN campaign IS NULL THEN '\\N' WHEN campaign = '' THEN '""'
            WHEN campaign LIKE '%,%' OR campaign LIKE '%"%'
            THEN '"' || replace(replace(campaign, '\\', '\\\\'), '"', '\\"') || '"' ELSE campaign END
       || ',' || CAST(sk AS VARCHAR) AS line
FROM ({DIM_CAMPAIGN})
"""

LEAD_FUNNEL_BY_CAMPAIGN = f"""
WITH m AS (SELECT lead_id, count(*) AS n FROM ({NORMALIZE_MESSAGES}) WHERE lead_id IS NOT NULL GROUP BY lead_id),
b AS (SELECT lead_id, count(*) AS n, sum(revenue) AS revenue FROM ({NORMALIZE_APPOINTMENTS})
      WHERE lead_id IS NOT NULL GROUP BY lead_id)
SELECT l.campaign, count(*) AS leads, count(m.n) AS messaged_leads, count(b.n) AS booked_leads,
       sum(b.revenue) AS booking_revenue
FROM ({NORMALIZE_LEADS}) l LEFT JOIN m ON m.lead_id = l.lead_id LEFT JOIN b ON b.lead_id = l.lead_id
GROUP BY l.campaign
"""
ORPHAN_ACTIVITY_BY_DAY = f"""
WITH known AS (SELECT DISTINCT lead_id FROM ({NORMALIZE_LEADS}) WHERE lead_id IS NOT NULL),
m AS (SELECT 'messages' AS feed, lead_id, CAST(msg_ts AS DATE) AS dt FROM ({NORMALIZE_MESSAGES})),
b AS (SELECT 'appointments' AS feed, lead_id, CAST(booked_ts AS DATE) AS dt FROM ({NORMALIZE_APPOINTMENTS})),
a AS (SELECT * FROM m UNION ALL SELECT * FROM b)
SELECT feed, dt, count(*) AS orphan_rows, count(DISTINCT lead_id) AS orphan_leads
FROM a WHERE lead_id IS NULL OR lead_id NOT IN (SELECT lead_id FROM known)
GROUP BY feed, dt
"""
COST_PER_LEAD_BY_MONTH = f"""
WITH l AS (SELECT campaign, date_trunc('month', CAST(created_at AS DATE)) AS month, count(*) AS leads
           FROM ({NORMALIZE_LEADS}) WHERE campaign IS NOT NULL GROUP BY 1, 2),
s AS (SELECT campaign, date_trunc('month', dt) AS month, sum(spend) AS spend
      FROM ({NORMALIZE_ADS_SPEND}) WHERE campaign IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(l.campaign, s.campaign) AS campaign, CAST(coalesce(l.month, s.month) AS DATE) AS month,
       coalesce(s.spend, 0.0) AS spend, coalesce(l.leads, 0) AS leads,
       CASE WHEN coalesce(l.leads, 0) > 0 THEN coalesce(s.spend, 0.0) / l.leads END AS cost_per_lead
FROM l FULL OUTER JOIN s ON l.campaign = s.campaign AND l.month = s.month
"""

BOOKING_SHOW_RATE_BY_SERVICE = f"""
WITH c AS (SELECT service, CAST(date_trunc('month', CAST(booked_ts AS DATE)) AS DATE) AS month, count(*) AS bookings,
             count(*) FILTER (lower(status) = 'done') AS done, count(*) FILTER (lower(status) = 'no_show') AS no_show,
             count(*) FILTER (lower(status) = 'cancelled') AS cancelled
           FROM ({NORMALIZE_APPOINTMENTS}) GROUP BY 1, 2)
SELECT *, done / nullif(done + no_show + cancelled, 0) AS show_rate FROM c
"""
BOOKING_STATUS_HISTORY = f"""
WITH s AS (SELECT src_file, trim(booking_id) AS booking_id, lower(trim(status)) AS status FROM booking_rows
           WHERE ({_empty('booked_ts')} OR ({_strict_ts('booked_ts')}) IS NOT NULL)
             AND ({_empty('revenue')} OR ({_strict_dec('revenue')}) IS NOT NULL)),
f AS (SELECT s.booking_id, l.landed_at, l.src_file, max(s.status) AS status FROM s JOIN landing_files l ON l.src_file = s.src_file
      WHERE s.booking_id <> '' AND s.status <> '' GROUP BY 1, 2, 3),
c AS (SELECT *, lag(status) OVER (PARTITION BY booking_id ORDER BY landed_at, src_file) AS before FROM f)
SELECT booking_id, row_number() OVER o AS version, status, landed_at AS valid_from, lead(landed_at) OVER o AS valid_to
FROM c WHERE before IS DISTINCT FROM status WINDOW o AS (PARTITION BY booking_id ORDER BY landed_at, src_file)
"""
CAMPAIGN_RETURN_TO_DATE = f"""
WITH a AS (SELECT campaign, dt, spend, NULL AS revenue FROM ({NORMALIZE_ADS_SPEND}) WHERE campaign IS NOT NULL
  UNION ALL SELECT l.campaign, CAST(b.booked_ts AS DATE), NULL, b.revenue
  FROM ({NORMALIZE_APPOINTMENTS}) b JOIN ({NORMALIZE_LEADS}) l ON l.lead_id = b.lead_id WHERE l.campaign IS NOT NULL),
d AS (SELECT campaign, dt, coalesce(sum(spend), 0) AS spend, coalesce(sum(revenue), 0) AS revenue FROM a GROUP BY 1, 2)
SELECT campaign, dt, sum(spend) OVER o AS spend_to_date, sum(revenue) OVER o AS revenue_to_date
FROM d WINDOW o AS (PARTITION BY campaign ORDER BY dt)
"""
RESPONSE_TIME_BY_CHANNEL = f"""
WITH m AS (SELECT *, lower(from_side) = 'lead' AS is_lead FROM ({NORMALIZE_MESSAGES})
           WHERE lead_id IS NOT NULL AND lower(from_side) <> 'system'),
w AS (SELECT *, lag(is_lead) OVER (PARTITION BY lead_id ORDER BY msg_ts, msg_id NULLS LAST) AS before,
        min(CASE WHEN NOT is_lead THEN msg_ts END) OVER (PARTITION BY lead_id ORDER BY msg_ts, msg_id NULLS LAST
          ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS answer FROM m)
SELECT CAST(msg_ts AS DATE) AS dt, channel, count(*) AS waits, count(answer) AS answered,
       median(epoch(answer) - epoch(msg_ts)) AS median_seconds
FROM w WHERE is_lead AND before IS DISTINCT FROM true GROUP BY 1, 2
"""


def _losses(feed: str, column: str, table: str, value: str) -> str:
    return (
        f"SELECT '{feed}' AS feed, '{column}' AS column_name, {column} AS cell, count(*) AS rows, count(DISTINCT src_file) AS files "
        f"FROM {table} WHERE trim({column}) <> '' AND ({value}) IS NULL GROUP BY {column}"
    )


TYPED_CONVERSION_LOSSES = " UNION ALL ".join(
    [
        _losses("leads", "created_at", "lead_rows", _lenient_ts("created_at")),
        _losses("messages", "msg_ts", "message_rows", _lenient_ts("msg_ts")),
        _losses("appointments", "booked_ts", "booking_rows", _lenient_ts("booked_ts")),
        _losses("appointments", "revenue", "booking_rows", _lenient_dec("revenue")),
        _losses("ads_spend", "dt", "spend_rows", _leading_date("dt")),
        _losses("ads_spend", "spend", "spend_rows", _lenient_dec("spend")),
    ]
)


def _repaired_days(feed: str) -> str:
    _, normalized, event = _FEEDS[feed]
    return f"""
SELECT '{feed}' AS feed, event_date, CAST(sum(b) AS BIGINT) AS rows_before, CAST(sum(a) AS BIGINT) AS rows_after FROM (
  SELECT CAST({event} AS DATE) AS event_date, sum(b) AS b, sum(a) AS a FROM (
    SELECT *, 1 AS b, 0 AS a FROM ({_stored(feed)}) UNION ALL SELECT *, 0, 1 FROM ({normalized}))
  GROUP BY {', '.join(FEEDS[feed].columns)})
GROUP BY event_date HAVING bool_or(a <> b)"""


REPAIR_SOURCE_DAYS = " UNION ALL ".join(_repaired_days(f) for f in _FEEDS)
ERASE_LEAD = " UNION ALL ".join(
    f"""SELECT '{f}' AS feed, count(*) FILTER (lead_id = 'LD200000000001') AS removed_rows,
  count(DISTINCT CAST({_FEEDS[f][2]} AS DATE)) FILTER (lead_id = 'LD200000000001') AS removed_days,
  count(*) FILTER (lead_id IS DISTINCT FROM 'LD200000000001') AS stored_rows FROM ({_FEEDS[f][1]})"""
    for f in ("leads", "messages", "appointments")
)

LAST_CONTACT_BEFORE_BOOKING = f"""
WITH messages AS (
  SELECT * FROM ({NORMALIZE_MESSAGES}) WHERE lead_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lead_id, msg_ts ORDER BY msg_id DESC NULLS FIRST) = 1)
SELECT b.booking_id, b.lead_id, b.booked_ts, m.msg_id, m.channel, m.from_side, epoch(b.booked_ts)::BIGINT - epoch(m.msg_ts)::BIGINT AS seconds_before
FROM ({NORMALIZE_APPOINTMENTS}) b ASOF LEFT JOIN messages m ON b.lead_id = m.lead_id AND b.booked_ts >= m.msg_ts"""
TIME_TO_BOOKING_CURVE = f"""
WITH leads AS (SELECT * FROM ({NORMALIZE_LEADS}) WHERE lead_id IS NOT NULL),
bookings AS (SELECT * FROM ({NORMALIZE_APPOINTMENTS})),
watched AS (SELECT greatest((SELECT max(created_at) FROM leads), (SELECT max(booked_ts) FROM bookings)) AS until),
seen AS (
  SELECT l.lead_id, any_value(l.channel) AS channel, any_value(l.created_at) AS created_at, min(b.booked_ts) AS booked_ts
  FROM leads l LEFT JOIN bookings b ON l.lead_id = b.lead_id AND b.booked_ts >= l.created_at GROUP BY l.lead_id),
days AS (
  SELECT channel, floor((epoch(coalesce(booked_ts, until)) - epoch(created_at)) / 86400)::INT AS day, count(*) AS leads, count(booked_ts) AS booked
  FROM seen, watched GROUP BY ALL),
risk AS (SELECT channel, day, booked, (sum(leads) OVER (PARTITION BY channel ORDER BY day DESC))::BIGINT AS at_risk FROM days)
SELECT channel, day, at_risk, booked, product(1 - booked / at_risk) OVER (PARTITION BY channel ORDER BY day) AS unbooked_share FROM risk WHERE booked > 0"""
LASTING_CAMPAIGN_KEYS = """
WITH seen AS (
  SELECT campaign, min(struct_pack(landed_at := landed_at, src_file := src_file)) AS first
  FROM lead_rows JOIN landing_files USING (src_file) WHERE feed = 'leads' AND campaign <> '' GROUP BY campaign)
SELECT campaign, row_number() OVER (ORDER BY first, campaign) AS sk, first.landed_at AS registered_at FROM seen"""

SQL_BY_JOB: dict[str, str] = {
    "last_contact_before_booking": LAST_CONTACT_BEFORE_BOOKING,
    "time_to_booking_curve": TIME_TO_BOOKING_CURVE,
    "lasting_campaign_keys": LASTING_CAMPAIGN_KEYS,
    "booking_show_rate_by_service": BOOKING_SHOW_RATE_BY_SERVICE,
    "booking_status_history": BOOKING_STATUS_HISTORY,
    "campaign_return_to_date": CAMPAIGN_RETURN_TO_DATE,
    "response_time_by_channel": RESPONSE_TIME_BY_CHANNEL,
    "typed_conversion_losses": TYPED_CONVERSION_LOSSES,
    "repair_source_days": REPAIR_SOURCE_DAYS,
    "erase_lead": ERASE_LEAD,
    "lead_funnel_by_campaign": LEAD_FUNNEL_BY_CAMPAIGN,
    "orphan_activity_by_day": ORPHAN_ACTIVITY_BY_DAY,
    "cost_per_lead_by_month": COST_PER_LEAD_BY_MONTH,
    "strict_scan_leads": STRICT_LEADS,
    "strict_scan_messages": STRICT_MESSAGES,
    "strict_scan_appointments": STRICT_APPOINTMENTS,
    "strict_scan_ads_spend": STRICT_ADS_SPEND,
    "normalize_leads": NORMALIZE_LEADS,
    "normalize_messages": NORMALIZE_MESSAGES,
    "normalize_appointments": NORMALIZE_APPOINTMENTS,
    "normalize_ads_spend": NORMALIZE_ADS_SPEND,
    "add_calendar_columns": ADD_CALENDAR_COLUMNS,
    "malformed_rows_report": MALFORMED_ROWS_REPORT,
    "d_campaign": D_CAMPAIGN,
    "f_interactions": F_INTERACTIONS,
    "f_bookings": F_BOOKINGS,
    "f_messages": F_MESSAGES,
    "f_ad_spend": F_AD_SPEND,
    "dim_campaign": DIM_CAMPAIGN,
    "fact_daily_bookings": FACT_DAILY_BOOKINGS,
    "fact_channel_messages": FACT_CHANNEL_MESSAGES,
    "fact_daily_spend": FACT_DAILY_SPEND,
    "consumption_consistency_check": CONSUMPTION_CONSISTENCY_CHECK,
    "register_source_tables": REGISTER_SOURCE_TABLES,
    "build_source_typed": BUILD_SOURCE_TYPED,
    "build_curated_layer": BUILD_CURATED_LAYER,
    "build_consumption_layer": BUILD_CONSUMPTION_LAYER,
    "export_delimited": EXPORT_DELIMITED,
    "scheduled_ingest_run": SCHEDULED_INGEST_RUN,
    "kpi_preview": KPI_PREVIEW,
    "rebuild_table": REBUILD_TABLE,
    "ingest_full_load": INGEST_FULL_LOAD,
    "ingest_incremental_load": INGEST_INCREMENTAL_LOAD,
    "ingest_restart_after_stop": INGEST_RESTART_AFTER_STOP,
    "high_watermark": HIGH_WATERMARK,
    "filter_after_watermark": FILTER_AFTER_WATERMARK,
    "late_rows_skipped": LATE_ROWS_SKIPPED,
    "overwrite_partitions_replay": OVERWRITE_PARTITIONS_REPLAY,
    "append_partitions": APPEND_PARTITIONS,
    "parquet_scan_round_trip": PARQUET_SCAN_ROUND_TRIP,
    "feed_row_counts": FEED_ROW_COUNTS,
    "trim_blank_to_null": TRIM_BLANK_TO_NULL,
    "lowercase_channel": LOWERCASE_CHANNEL,
    "fill_default_source": FILL_DEFAULT_SOURCE,
    "lenient_cast_revenue": LENIENT_CAST_REVENUE,
    "drop_null_event_time": DROP_NULL_EVENT_TIME,
    "filter_non_empty_campaign": FILTER_NON_EMPTY_CAMPAIGN,
    "filter_positive_spend": FILTER_POSITIVE_SPEND,
    "dedup_messages_by_key": DEDUP_MESSAGES_BY_KEY,
    "dedup_spend_by_campaign_day": DEDUP_SPEND_BY_CAMPAIGN_DAY,
    "distinct_campaigns": DISTINCT_CAMPAIGNS,
    "daily_summary_clean": DAILY_SUMMARY_CLEAN,
    "daily_summary_incremental": DAILY_SUMMARY_INCREMENTAL,
    "campaign_coverage": CAMPAIGN_COVERAGE,
    "source_typed_leads": SOURCE_TYPED_LEADS,
    "source_typed_messages": SOURCE_TYPED_MESSAGES,
    "source_typed_appointments": SOURCE_TYPED_APPOINTMENTS,
    "source_typed_ads_spend": SOURCE_TYPED_ADS_SPEND,
    "duplicate_key_report": DUPLICATE_KEY_REPORT,
    "overwrite_table_by_position": OVERWRITE_TABLE_BY_POSITION,
}
