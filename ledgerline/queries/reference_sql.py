"""Independent SQL statements of what the reports return.

Written for DuckDB over views named after the input tables (``payments``,
``payment_files``, ``payment_messages``, ``lookback_pairs``,
``access_requests``).  They restate each report directly from its definition,
with window ranking and correlated counts instead of the aggregation and
range-frame formulation of the Spark code, so that agreement between the two
is evidence of correctness.  All calendar work is done on UTC wall-clock time.
"""

from __future__ import annotations

# Current transactions: usable history rows, greatest version per id.
_CURRENT = """
ct_all AS (
    SELECT id, amt, t_date, bu_id, pi_id, timezone('UTC', t_date) AS tu
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id
            ORDER BY batch_id DESC, received_at DESC, t_date DESC, amt DESC, bu_id DESC, pi_id DESC
        ) AS rn
        FROM payments
        WHERE id IS NOT NULL AND amt IS NOT NULL AND t_date IS NOT NULL
          AND bu_id IS NOT NULL AND pi_id IS NOT NULL
    ) WHERE rn = 1
),
ct AS (SELECT *, CAST(date_trunc('month', tu) AS DATE) AS month FROM ct_all)
"""

# Feed lines split into fields and checked against the line rules.
_FEEDS = """
msg AS (
    SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_ts, value FROM payment_messages
),
raw_lines AS (
    SELECT 'file' AS source, file_name, line_no, NULL::VARCHAR AS topic, NULL::INTEGER AS kafka_partition,
           NULL::BIGINT AS kafka_offset, landed_at AS arrival, line AS txt, line AS raw
    FROM payment_files
    UNION ALL
    SELECT 'message', NULL, NULL, topic, kafka_partition, kafka_offset, kafka_ts,
           TRY(decode(value)), TRY(decode(value))
    FROM msg
),
split_lines AS (SELECT *, string_split(txt, '|') AS p FROM raw_lines),
typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS INTEGER) END AS amt_v,
        CASE WHEN regexp_full_match(p[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(p[3], '%Y-%m-%d')
             WHEN regexp_full_match(p[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(replace(p[3], 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS tu_v
    FROM split_lines
),
checked AS (
    SELECT *, coalesce(txt IS NOT NULL AND len(p) = 5 AND p[1] <> '' AND amt_v IS NOT NULL
                       AND tu_v IS NOT NULL AND p[4] <> '' AND p[5] <> '', false) AS valid
    FROM typed
),
feed AS (
    SELECT p[1] AS id, amt_v AS amt, timezone('UTC', tu_v) AS t_date, p[4] AS bu_id, p[5] AS pi_id,
           tu_v AS tu, arrival, source
    FROM checked WHERE valid
)
"""

# Merged transactions: feed rows outrank history rows; latest arrival wins among them.
_MERGED = """
versions AS (
    SELECT id, amt, t_date, bu_id, pi_id, timezone('UTC', t_date) AS tu, 0 AS src, batch_id AS seq,
           received_at AS arrival
    FROM payments
    WHERE id IS NOT NULL AND amt IS NOT NULL AND t_date IS NOT NULL AND bu_id IS NOT NULL AND pi_id IS NOT NULL
    UNION ALL
    SELECT id, amt, t_date, bu_id, pi_id, tu, 1, 0, arrival FROM feed
),
mt AS (
    SELECT id, amt, t_date, bu_id, pi_id, tu, CAST(date_trunc('month', tu) AS DATE) AS month
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id ORDER BY src DESC, seq DESC, arrival DESC, t_date DESC, amt DESC,
                                     bu_id DESC, pi_id DESC) AS rn
        FROM versions
    ) WHERE rn = 1
)
"""

def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


def _mt_prefix() -> str:
    return _with(_CURRENT, _FEEDS, _MERGED)


def _series(source: str, min_prior: int, name: str = "series") -> str:
    """Ratio series over ``source`` by a correlated count of lookback rows."""
    return f"""
{name}_act AS (SELECT DISTINCT bu_id, pi_id, month FROM {source}),
{name} AS (
    SELECT a.bu_id, a.month, count(*)::BIGINT AS all_count,
           count(*) FILTER (WHERE (
               SELECT count(*) FROM {source} c
               WHERE c.bu_id = a.bu_id AND c.pi_id = a.pi_id
                 AND c.tu >= a.month - INTERVAL 12 MONTH AND c.tu < a.month) >= {min_prior})::BIGINT AS recur_count
    FROM {name}_act a GROUP BY a.bu_id, a.month
)
"""


_SERIES_COLS = "bu_id, month, all_count, recur_count, recur_count::DOUBLE / all_count AS rcr"
_TX = "id, amt, t_date, bu_id, pi_id, month"

CURRENT_TRANSACTIONS_SQL = _with(_CURRENT) + f" SELECT {_TX} FROM ct"
MERGED_TRANSACTIONS_SQL = _mt_prefix() + f" SELECT {_TX} FROM mt"

DECODED_MESSAGES_SQL = _with(_FEEDS) + """
SELECT topic, kafka_partition, kafka_offset,
       CASE WHEN valid THEN p[1] END AS id, CASE WHEN valid THEN amt_v END AS amt,
       CASE WHEN valid THEN timezone('UTC', tu_v) END AS t_date,
       CASE WHEN valid THEN p[4] END AS bu_id, CASE WHEN valid THEN p[5] END AS pi_id, valid
FROM checked WHERE source = 'message'
"""

REJECTED_LINES_KEYS_SQL = _with(_FEEDS) + """
SELECT source, file_name, line_no, topic, kafka_partition, kafka_offset FROM checked WHERE NOT valid
"""

MONTH_TRANSACTIONS_SQL = _with(_CURRENT) + f"""
SELECT {_TX} FROM ct WHERE tu >= TIMESTAMP '2025-12-01' AND tu < TIMESTAMP '2026-01-01'
"""
DAY_TRANSACTIONS_SQL = _with(_CURRENT) + f"""
SELECT {_TX} FROM ct WHERE tu >= TIMESTAMP '2025-12-31' AND tu < TIMESTAMP '2026-01-01'
"""
LOOKBACK_TRANSACTIONS_SQL = _with(_CURRENT) + f"""
SELECT {_TX} FROM ct WHERE tu >= TIMESTAMP '2024-12-01' AND tu < TIMESTAMP '2025-12-01'
"""
PREVIOUS_MONTH_TRANSACTIONS_SQL = _with(_CURRENT) + f"""
SELECT {_TX} FROM ct WHERE tu >= TIMESTAMP '2024-12-01' AND tu < TIMESTAMP '2025-01-01'
"""

ACTIVE_CUSTOMERS_SQL = _with(_CURRENT) + """
SELECT DISTINCT DATE '2025-12-01' AS month, bu_id, pi_id FROM ct WHERE month = DATE '2025-12-01'
"""
LOOKBACK_CUSTOMERS_SQL = _with(_CURRENT) + """
SELECT DISTINCT DATE '2025-12-01' AS month, bu_id, pi_id FROM ct
WHERE tu >= TIMESTAMP '2024-12-01' AND tu < TIMESTAMP '2025-12-01'
"""
RECURRENT_CUSTOMERS_SQL = _with(_CURRENT) + """
SELECT DISTINCT DATE '2025-12-01' AS month, a.bu_id, a.pi_id FROM ct a
WHERE a.month = DATE '2025-12-01' AND EXISTS (
    SELECT 1 FROM ct l WHERE l.bu_id = a.bu_id AND l.pi_id = a.pi_id
      AND l.tu >= TIMESTAMP '2024-12-01' AND l.tu < TIMESTAMP '2025-12-01')
"""
STRICT_RECURRENT_CUSTOMERS_SQL = _with(_CURRENT) + """
SELECT DISTINCT DATE '2025-12-01' AS month, a.bu_id, a.pi_id FROM ct a
WHERE a.month = DATE '2025-12-01' AND (
    SELECT count(*) FROM ct l WHERE l.bu_id = a.bu_id AND l.pi_id = a.pi_id
      AND l.tu >= TIMESTAMP '2024-12-01' AND l.tu < TIMESTAMP '2025-12-01') >= 2
"""

_DEC_SERIES = _series("ct", 1)
ACTIVE_COUNT_SQL = _with(_CURRENT, _DEC_SERIES) + """
SELECT b.bu_id, coalesce(s.all_count, 0)::BIGINT AS all_count
FROM (SELECT DISTINCT bu_id FROM ct) b LEFT JOIN series s ON s.bu_id = b.bu_id AND s.month = DATE '2025-12-01'
"""
RECURRENT_COUNT_SQL = _with(_CURRENT, _DEC_SERIES) + """
SELECT b.bu_id, coalesce(s.recur_count, 0)::BIGINT AS recur_count
FROM (SELECT DISTINCT bu_id FROM ct) b LEFT JOIN series s ON s.bu_id = b.bu_id AND s.month = DATE '2025-12-01'
"""
RECURRENT_RATIO_SQL = _with(_CURRENT, _DEC_SERIES) + """
SELECT b.bu_id, coalesce(s.recur_count::DOUBLE / s.all_count, 0.0) AS rcr
FROM (SELECT DISTINCT bu_id FROM ct) b LEFT JOIN series s ON s.bu_id = b.bu_id AND s.month = DATE '2025-12-01'
"""
CUSTOMER_COUNTS_SQL = _with(_CURRENT, _DEC_SERIES) + """
SELECT bu_id, all_count, recur_count FROM series WHERE month = DATE '2025-12-01'
"""
ACTIVE_BUSINESSES_SQL = _with(_CURRENT) + """
SELECT DISTINCT bu_id FROM ct WHERE month = DATE '2025-12-01'
"""
SAMPLE_BUSINESSES_SQL = _with(_CURRENT) + """
SELECT bu_id FROM (SELECT DISTINCT bu_id FROM ct WHERE month = DATE '2025-12-01') ORDER BY bu_id LIMIT 5
"""

RATIO_SERIES_SQL = _with(_CURRENT, _series("ct", 1)) + f" SELECT {_SERIES_COLS} FROM series"
STRICT_RATIO_SERIES_SQL = _with(_CURRENT, _series("ct", 2)) + f" SELECT {_SERIES_COLS} FROM series"

_MT_SERIES = _series("mt", 1)
LIVE_RATIO_SQL = _mt_prefix() + "," + _MT_SERIES + f"""
SELECT {_SERIES_COLS} FROM series WHERE month = DATE '2026-01-01'
"""
MERGED_RATIO_SERIES_SQL = _mt_prefix() + "," + _MT_SERIES + f" SELECT {_SERIES_COLS} FROM series"
CLOSED_MONTH_RATIOS_SQL = _mt_prefix() + "," + _MT_SERIES + f"""
SELECT {_SERIES_COLS} FROM series WHERE month = DATE '2025-12-01'
"""
BACKFILLED_RATIO_HISTORY_SQL = _mt_prefix() + "," + _MT_SERIES + f"""
SELECT {_SERIES_COLS} FROM series WHERE month < DATE '2026-01-01'
"""
REPLAYED_RATIO_HISTORY_SQL = _with(_CURRENT, _series("ct", 1)) + f"""
SELECT {_SERIES_COLS} FROM series WHERE month >= DATE '2022-01-01' AND month < DATE '2026-01-01'
"""
LARGEST_BUSINESS_MERGED_SERIES_SQL = _mt_prefix() + "," + _MT_SERIES + f"""
, top AS (SELECT bu_id FROM ct GROUP BY bu_id ORDER BY count(*) DESC, bu_id LIMIT 1)
SELECT {_SERIES_COLS} FROM series WHERE bu_id IN (SELECT bu_id FROM top)
"""
LARGEST_BUSINESS_HISTORY_SQL = _with(_CURRENT, _series("ct", 1)) + f"""
, top AS (SELECT bu_id FROM ct GROUP BY bu_id ORDER BY count(*) DESC, bu_id LIMIT 1)
SELECT {_SERIES_COLS} FROM series WHERE bu_id IN (SELECT bu_id FROM top) AND month < DATE '2026-01-01'
"""
HISTORY_WITH_LIVE_SQL = _mt_prefix() + "," + _series("ct", 1, "closed") + "," + _MT_SERIES + f"""
SELECT {_SERIES_COLS}, false AS live FROM closed WHERE month < DATE '2026-01-01'
UNION ALL
SELECT {_SERIES_COLS}, true AS live FROM series WHERE month = DATE '2026-01-01'
"""
RATIO_REPORT_SQL = _mt_prefix() + "," + _series("ct", 1, "closed") + "," + _MT_SERIES + f"""
, sample AS (SELECT DISTINCT bu_id FROM mt WHERE month = DATE '2026-01-01' ORDER BY bu_id LIMIT 5)
SELECT {_SERIES_COLS}, false AS live FROM closed
WHERE month < DATE '2026-01-01' AND bu_id IN (SELECT bu_id FROM sample)
UNION ALL
SELECT {_SERIES_COLS}, true AS live FROM series
WHERE month = DATE '2026-01-01' AND bu_id IN (SELECT bu_id FROM sample)
"""
REOPENED_MONTHS_SQL = _mt_prefix() + "," + _series("ct", 1, "old") + "," + _MT_SERIES + """
SELECT coalesce(o.bu_id, n.bu_id) AS bu_id, coalesce(o.month, n.month) AS month,
       o.all_count AS old_all_count, o.recur_count AS old_recur_count,
       n.all_count AS new_all_count, n.recur_count AS new_recur_count
FROM old o FULL OUTER JOIN series n ON o.bu_id = n.bu_id AND o.month = n.month
WHERE o.all_count IS DISTINCT FROM n.all_count OR o.recur_count IS DISTINCT FROM n.recur_count
"""
RATIOS_FOR_REQUESTED_BUSINESSES_SQL = _mt_prefix() + "," + _MT_SERIES + """
SELECT b.bu_id, coalesce(s.all_count, 0)::BIGINT AS all_count, coalesce(s.recur_count, 0)::BIGINT AS recur_count,
       coalesce(s.recur_count::DOUBLE / s.all_count, 0.0) AS rcr
FROM (SELECT DISTINCT bu_id FROM access_requests WHERE kind = 'series' AND bu_id IS NOT NULL) b
LEFT JOIN series s ON s.bu_id = b.bu_id AND s.month = DATE '2026-01-01'
"""
SERIES_REQUEST_ANSWERS_SQL = _mt_prefix() + "," + _MT_SERIES + """
SELECT r.request_id, s.bu_id, s.month, s.all_count, s.recur_count, s.recur_count::DOUBLE / s.all_count AS rcr
FROM access_requests r JOIN series s ON s.bu_id = r.bu_id WHERE r.kind = 'series'
"""
LOOKUP_REQUEST_ANSWERS_SQL = _mt_prefix() + """
SELECT r.request_id, m.id, m.amt, m.t_date, m.bu_id, m.pi_id
FROM access_requests r JOIN mt m ON m.bu_id = r.bu_id AND m.pi_id = r.pi_id WHERE r.kind = 'lookup'
"""
FIRST_LOOKUP_TRANSACTIONS_SQL = _with(_CURRENT) + f"""
, first AS (SELECT bu_id, pi_id FROM access_requests WHERE kind = 'lookup' ORDER BY request_id LIMIT 1)
SELECT {_TX} FROM ct WHERE EXISTS (SELECT 1 FROM first f WHERE f.bu_id = ct.bu_id AND f.pi_id = ct.pi_id)
"""
REQUESTED_PAIR_TRANSACTIONS_SQL = _with(_CURRENT) + f"""
SELECT {_TX} FROM ct WHERE EXISTS (
    SELECT 1 FROM access_requests r WHERE r.kind = 'lookup' AND r.bu_id = ct.bu_id AND r.pi_id = ct.pi_id)
"""

_LIVE_SETS = """
lb AS (SELECT DISTINCT bu_id, pi_id FROM ct WHERE tu >= TIMESTAMP '2025-01-01' AND tu < TIMESTAMP '2026-01-01'),
stored_active AS (SELECT DISTINCT bu_id, pi_id FROM ct WHERE month = DATE '2026-01-01'),
new_pairs AS (
    SELECT DISTINCT bu_id, pi_id FROM feed WHERE tu >= TIMESTAMP '2026-01-01' AND tu < TIMESTAMP '2026-02-01')
"""
GROWN_ACTIVE_SET_SQL = _mt_prefix() + "," + _LIVE_SETS + """
SELECT DISTINCT DATE '2026-01-01' AS month, bu_id, pi_id FROM (
    SELECT * FROM stored_active UNION ALL SELECT * FROM new_pairs)
"""
GROWN_RECURRENT_SET_SQL = _mt_prefix() + "," + _LIVE_SETS + """
SELECT DISTINCT DATE '2026-01-01' AS month, bu_id, pi_id FROM (
    SELECT * FROM stored_active UNION ALL SELECT * FROM new_pairs)
WHERE (bu_id, pi_id) IN (SELECT (bu_id, pi_id) FROM lb)
"""
APPENDED_MEMBERS_SQL = _mt_prefix() + "," + _LIVE_SETS + """
SELECT DATE '2026-01-01' AS month, bu_id, pi_id FROM new_pairs
WHERE (bu_id, pi_id) NOT IN (SELECT (bu_id, pi_id) FROM stored_active)
"""
REPLACED_ACTIVE_SET_SQL = _mt_prefix() + """
SELECT DISTINCT DATE '2025-12-01' AS month, bu_id, pi_id FROM mt WHERE month = DATE '2025-12-01'
"""

LATE_ARRIVALS_SQL = """
WITH u AS (
    SELECT DISTINCT *, CAST(date_trunc('month', timezone('UTC', t_date)) AS DATE) AS month FROM payments
    WHERE id IS NOT NULL AND amt IS NOT NULL AND t_date IS NOT NULL AND bu_id IS NOT NULL AND pi_id IS NOT NULL
)
SELECT month, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE timezone('UTC', received_at) >= month + INTERVAL 1 MONTH)::BIGINT AS n_late,
       count(DISTINCT bu_id) FILTER (WHERE timezone('UTC', received_at) >= month + INTERVAL 1 MONTH)::BIGINT
           AS n_late_businesses
FROM u GROUP BY month
"""
CONFLICTING_IDS_SQL = """
SELECT id, count(*)::BIGINT AS n_rows, count(DISTINCT (amt, t_date, bu_id, pi_id))::BIGINT AS n_versions
FROM payments
WHERE id IS NOT NULL AND amt IS NOT NULL AND t_date IS NOT NULL AND bu_id IS NOT NULL AND pi_id IS NOT NULL
GROUP BY id HAVING count(DISTINCT (amt, t_date, bu_id, pi_id)) > 1
"""
CONSUMED_OFFSETS_SQL = """
SELECT topic, kafka_partition, count(DISTINCT kafka_offset)::BIGINT AS n_records,
       min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset,
       (count(*) - count(DISTINCT kafka_offset))::BIGINT AS n_rereads
FROM payment_messages GROUP BY topic, kafka_partition
"""
LOOKBACK_SEED_PAIRS_SQL = """
SELECT DISTINCT bu_id, pi_id FROM lookback_pairs WHERE bu_id IS NOT NULL AND pi_id IS NOT NULL
"""
SEED_DRIFT_SQL = _with(_CURRENT) + """
, s AS (SELECT DISTINCT bu_id, pi_id FROM lookback_pairs WHERE bu_id IS NOT NULL AND pi_id IS NOT NULL),
t AS (SELECT DISTINCT bu_id, pi_id FROM ct WHERE tu >= TIMESTAMP '2025-01-01' AND tu < TIMESTAMP '2026-01-01')
SELECT coalesce(s.bu_id, t.bu_id) AS bu_id, coalesce(s.pi_id, t.pi_id) AS pi_id,
       s.bu_id IS NOT NULL AS in_seed, t.bu_id IS NOT NULL AS in_table
FROM s FULL OUTER JOIN t ON s.bu_id = t.bu_id AND s.pi_id = t.pi_id
WHERE s.bu_id IS NULL OR t.bu_id IS NULL
"""
FEED_QUALITY_SUMMARY_SQL = _with(_FEEDS) + """
SELECT source, count(*)::BIGINT AS n_records, count(*) FILTER (WHERE valid)::BIGINT AS n_valid,
       count(*) FILTER (WHERE NOT valid)::BIGINT AS n_invalid,
       count(DISTINCT p[1]) FILTER (WHERE valid)::BIGINT AS n_ids
FROM checked GROUP BY source
"""
BUSINESS_SIZE_PROFILE_SQL = _with(_CURRENT) + """
SELECT bu_id, count(*)::BIGINT AS n_txn, count(DISTINCT pi_id)::BIGINT AS n_customers,
       min(month) AS first_month, max(month) AS last_month,
       count(*)::DOUBLE / (SELECT count(*) FROM ct) AS share
FROM ct GROUP BY bu_id
"""
PARTIAL_LOOKBACK_MONTHS_SQL = _with(_CURRENT, _series("ct", 1)) + """
, f AS (SELECT bu_id, min(month) AS first_month FROM ct GROUP BY bu_id)
SELECT s.bu_id, s.month,
       ((year(s.month) * 12 + month(s.month)) - (year(f.first_month) * 12 + month(f.first_month)))::INTEGER
           AS months_of_history,
       s.recur_count::DOUBLE / s.all_count AS rcr
FROM series s JOIN f ON f.bu_id = s.bu_id
WHERE f.first_month > s.month - INTERVAL 12 MONTH
"""
MONTH_PARTITION_SIZES_SQL = _with(_CURRENT) + """
SELECT month, count(*)::BIGINT AS n_rows, count(DISTINCT bu_id)::BIGINT AS n_businesses FROM ct GROUP BY month
"""


def _merged_with(feed_filter: str) -> str:
    """Merged transactions over the feed rows that pass ``feed_filter`` only."""
    merged = _MERGED.replace("SELECT id, amt, t_date, bu_id, pi_id, tu, 1, 0, arrival FROM feed",
                             f"SELECT id, amt, t_date, bu_id, pi_id, tu, 1, 0, arrival FROM feed WHERE {feed_filter}")
    return _with(_CURRENT, _FEEDS, merged) + f" SELECT {_TX} FROM mt"


FILE_UPSERTED_TRANSACTIONS_SQL = _merged_with("source = 'file'")
MESSAGE_UPSERTED_TRANSACTIONS_SQL = _merged_with("source = 'message'")

CUSTOMER_SETS_SQL = _with(_CURRENT) + """
SELECT bu_id, list(pi_id ORDER BY pi_id) AS pi_ids
FROM (SELECT DISTINCT bu_id, pi_id FROM ct WHERE month = DATE '2025-12-01') GROUP BY bu_id
"""

_BOOT = """
seed AS (SELECT DISTINCT bu_id, pi_id FROM lookback_pairs WHERE bu_id IS NOT NULL AND pi_id IS NOT NULL),
boot_active AS (SELECT DISTINCT bu_id, pi_id FROM ct WHERE month = DATE '2026-01-01'),
boot_recurrent AS (SELECT * FROM boot_active WHERE (bu_id, pi_id) IN (SELECT (bu_id, pi_id) FROM seed))
"""
BOOTSTRAP_SETS_SQL = _with(_CURRENT, _BOOT) + """
SELECT 'lookback' AS set_name, DATE '2026-01-01' AS month, bu_id, pi_id FROM seed
UNION ALL SELECT 'active', DATE '2026-01-01', bu_id, pi_id FROM boot_active
UNION ALL SELECT 'recurrent', DATE '2026-01-01', bu_id, pi_id FROM boot_recurrent
"""
DAILY_UPDATED_SETS_SQL = _mt_prefix() + "," + _BOOT + """
, day_pairs AS (SELECT DISTINCT bu_id, pi_id FROM mt
                WHERE tu >= TIMESTAMP '2026-01-16' AND tu < TIMESTAMP '2026-01-17')
SELECT 'lookback' AS set_name, DATE '2026-01-01' AS month, bu_id, pi_id FROM seed
UNION ALL SELECT DISTINCT 'active', DATE '2026-01-01', bu_id, pi_id FROM (
    SELECT * FROM boot_active UNION ALL SELECT * FROM day_pairs)
UNION ALL SELECT DISTINCT 'recurrent', DATE '2026-01-01', bu_id, pi_id FROM (
    SELECT * FROM boot_recurrent UNION ALL
    SELECT * FROM day_pairs WHERE (bu_id, pi_id) IN (SELECT (bu_id, pi_id) FROM seed))
"""
STREAMED_CUSTOMER_SETS_SQL = _mt_prefix() + "," + _BOOT + """
, new_pairs AS (SELECT DISTINCT bu_id, pi_id FROM feed
                WHERE tu >= TIMESTAMP '2026-01-01' AND tu < TIMESTAMP '2026-02-01')
SELECT DISTINCT 'active' AS set_name, DATE '2026-01-01' AS month, bu_id, pi_id FROM (
    SELECT * FROM boot_active UNION ALL SELECT * FROM new_pairs)
UNION ALL SELECT DISTINCT 'recurrent', DATE '2026-01-01', bu_id, pi_id FROM (
    SELECT * FROM boot_recurrent UNION ALL
    SELECT * FROM new_pairs WHERE (bu_id, pi_id) IN (SELECT (bu_id, pi_id) FROM seed))
"""
STREAMED_LIVE_RATIO_SQL = "WITH sets AS (" + STREAMED_CUSTOMER_SETS_SQL + """)
SELECT bu_id, count(*) FILTER (WHERE set_name = 'active')::BIGINT AS all_count,
       count(*) FILTER (WHERE set_name = 'recurrent')::BIGINT AS recur_count,
       (count(*) FILTER (WHERE set_name = 'recurrent'))::DOUBLE / count(*) FILTER (WHERE set_name = 'active') AS rcr
FROM sets GROUP BY bu_id HAVING count(*) FILTER (WHERE set_name = 'active') > 0
"""
ROLLOVER_SETS_SQL = _mt_prefix() + """
, lb AS (SELECT DISTINCT bu_id, pi_id FROM mt WHERE tu >= TIMESTAMP '2025-01-01' AND tu < TIMESTAMP '2026-01-01'),
act AS (SELECT DISTINCT bu_id, pi_id FROM mt WHERE month = DATE '2026-01-01')
SELECT 'lookback' AS set_name, DATE '2026-01-01' AS month, bu_id, pi_id FROM lb
UNION ALL SELECT 'active', DATE '2026-01-01', bu_id, pi_id FROM act
UNION ALL SELECT 'recurrent', DATE '2026-01-01', bu_id, pi_id FROM act
WHERE (bu_id, pi_id) IN (SELECT (bu_id, pi_id) FROM lb)
"""
DAILY_REPLAY_SETS_SQL = _with(_CURRENT) + """
, lb AS (SELECT DISTINCT bu_id, pi_id FROM ct WHERE tu >= TIMESTAMP '2024-12-01' AND tu < TIMESTAMP '2025-12-01'),
act AS (SELECT DISTINCT bu_id, pi_id FROM ct WHERE month = DATE '2025-12-01')
SELECT 'active' AS set_name, DATE '2025-12-01' AS month, bu_id, pi_id FROM act
UNION ALL SELECT 'recurrent', DATE '2025-12-01', bu_id, pi_id FROM act
WHERE (bu_id, pi_id) IN (SELECT (bu_id, pi_id) FROM lb)
"""
COMPACTED_MONTHS_SQL = _mt_prefix() + """
, diff AS (
    (SELECT id, amt, t_date, bu_id, pi_id, month FROM ct EXCEPT SELECT id, amt, t_date, bu_id, pi_id, month FROM mt)
    UNION ALL
    (SELECT id, amt, t_date, bu_id, pi_id, month FROM mt EXCEPT SELECT id, amt, t_date, bu_id, pi_id, month FROM ct)
)
SELECT m.month, (SELECT count(*) FROM mt WHERE mt.month = m.month)::BIGINT AS n_rows
FROM (SELECT DISTINCT month FROM diff) m
"""

DAILY_RATIO_PROGRESS_SQL = _mt_prefix() + """
, pairs AS (
    SELECT bu_id, pi_id, min(CAST(tu AS DATE)) AS first_day FROM mt
    WHERE month = DATE '2026-01-01' AND tu < TIMESTAMP '2026-01-21' GROUP BY bu_id, pi_id
),
flags AS (
    SELECT p.*, EXISTS (
        SELECT 1 FROM mt l WHERE l.bu_id = p.bu_id AND l.pi_id = p.pi_id
          AND l.tu >= TIMESTAMP '2025-01-01' AND l.tu < TIMESTAMP '2026-01-01') AS rec
    FROM pairs p
),
days AS (
    SELECT bu_id, CAST(unnest(generate_series(CAST(min(first_day) AS TIMESTAMP), TIMESTAMP '2026-01-20',
                                              INTERVAL 1 DAY)) AS DATE) AS day
    FROM flags GROUP BY bu_id
)
SELECT d.bu_id, DATE '2026-01-01' AS month, d.day,
       count(*) FILTER (WHERE f.first_day <= d.day)::BIGINT AS all_count,
       count(*) FILTER (WHERE f.first_day <= d.day AND f.rec)::BIGINT AS recur_count,
       (count(*) FILTER (WHERE f.first_day <= d.day AND f.rec))::DOUBLE
           / count(*) FILTER (WHERE f.first_day <= d.day) AS rcr
FROM days d JOIN flags f ON f.bu_id = d.bu_id
GROUP BY d.bu_id, d.day
"""

PENDING_LOG_SQL = _with(_FEEDS) + """
, per_run AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY source, id ORDER BY arrival DESC, t_date DESC, amt DESC, bu_id DESC, pi_id DESC) AS rn
        FROM feed
    ) WHERE rn = 1
)
SELECT CAST(date_trunc('month', tu) AS DATE) AS month, count(*)::BIGINT AS n_pending,
       count(DISTINCT id)::BIGINT AS n_ids, min(arrival) AS oldest_arrival
FROM per_run GROUP BY 1
"""

REQUESTED_SERIES_OF_A_YEAR_SQL = _mt_prefix() + "," + _MT_SERIES + f"""
SELECT {_SERIES_COLS} FROM series
WHERE month BETWEEN DATE '2025-02-01' AND DATE '2026-01-01'
  AND bu_id IN (SELECT bu_id FROM access_requests WHERE kind = 'series')
"""

STORED_LOOKUP_SQL = _mt_prefix() + f"""
, asked AS (
    SELECT bu_id, pi_id FROM access_requests
    WHERE kind = 'lookup' AND bu_id IS NOT NULL AND pi_id IS NOT NULL ORDER BY request_id LIMIT 1
)
SELECT {_TX} FROM mt WHERE (bu_id, pi_id) IN (SELECT (bu_id, pi_id) FROM asked)
"""

COHORT_RETENTION_SQL = _mt_prefix() + """
, cohorts AS (SELECT bu_id, pi_id, min(month) AS cohort FROM mt GROUP BY bu_id, pi_id),
sizes AS (SELECT bu_id, cohort, count(*) AS cohort_size FROM cohorts GROUP BY bu_id, cohort)
SELECT bu_id, cohort, month, cohort_size, count(DISTINCT pi_id) AS n_active,
       count(DISTINCT pi_id)::DOUBLE / cohort_size AS retention
FROM mt JOIN cohorts USING (bu_id, pi_id) JOIN sizes USING (bu_id, cohort)
GROUP BY bu_id, cohort, month, cohort_size
"""

RECURRENT_SALES_SQL = _mt_prefix() + """
SELECT t.bu_id, t.month, sum(t.amt)::BIGINT AS total_amt,
       coalesce(sum(t.amt) FILTER (WHERE EXISTS (
           SELECT 1 FROM mt l WHERE l.bu_id = t.bu_id AND l.pi_id = t.pi_id
             AND l.month >= t.month - INTERVAL 12 MONTH AND l.month < t.month)), 0)::BIGINT AS recur_amt
FROM mt t GROUP BY t.bu_id, t.month
"""

# The table and the ratio series as they stand after every day of arrivals, and before the first.
_NIGHTS = """
arrived AS (SELECT *, CAST(timezone('UTC', arrival) AS DATE) AS run_day FROM checked),
nights AS (SELECT run_day, lag(run_day, 1, run_day - 1) OVER (ORDER BY run_day) AS eve
           FROM (SELECT DISTINCT run_day FROM arrived)),
stands AS (SELECT run_day FROM nights UNION SELECT min(eve) FROM nights),
state AS (
    SELECT run_day, id, amt, t_date, bu_id, pi_id, tu, CAST(date_trunc('month', tu) AS DATE) AS month
    FROM (SELECT d.run_day, v.*, row_number() OVER (
              PARTITION BY d.run_day, id ORDER BY src DESC, seq DESC, arrival DESC, t_date DESC, amt DESC,
                                                  bu_id DESC, pi_id DESC) AS rn
          FROM stands d JOIN versions v ON v.src = 0 OR CAST(timezone('UTC', v.arrival) AS DATE) <= d.run_day)
    WHERE rn = 1
),
members AS (SELECT DISTINCT run_day, bu_id, pi_id, month FROM state),
points AS (
    SELECT a.run_day, a.bu_id, a.month, count(*) AS all_count, count(*) FILTER (WHERE EXISTS (
               SELECT 1 FROM members l WHERE l.run_day = a.run_day AND l.bu_id = a.bu_id AND l.pi_id = a.pi_id
                 AND l.month >= a.month - INTERVAL 12 MONTH AND l.month < a.month)) AS recur_count
    FROM members a GROUP BY ALL
)
"""
NIGHTLY_REPORTS_SQL = _mt_prefix() + "," + _NIGHTS + """
SELECT n.run_day,
       (SELECT count(*) FROM arrived a WHERE a.run_day = n.run_day) AS n_records,
       (SELECT count(*) FROM arrived a WHERE a.run_day = n.run_day AND NOT a.valid) AS n_invalid,
       (SELECT count(*) FROM state s WHERE s.run_day = n.run_day
          AND s.id NOT IN (SELECT id FROM state p WHERE p.run_day = n.eve)) AS n_new,
       (SELECT count(*) FROM state s JOIN state p USING (id) WHERE s.run_day = n.run_day AND p.run_day = n.eve
          AND (s.amt, s.t_date, s.bu_id, s.pi_id) <> (p.amt, p.t_date, p.bu_id, p.pi_id)) AS n_changed,
       (SELECT count(*) FROM state s WHERE s.run_day = n.run_day) AS n_rows,
       (SELECT count(*) FROM (SELECT * FROM points WHERE run_day = n.run_day) s
          FULL JOIN (SELECT * FROM points WHERE run_day = n.eve) p ON s.bu_id = p.bu_id AND s.month = p.month
          WHERE s.all_count IS DISTINCT FROM p.all_count OR s.recur_count IS DISTINCT FROM p.recur_count) AS n_points
FROM nights n
"""

TRANSACTION_CHANGES_SQL = _mt_prefix() + """,
told AS (
    SELECT id, arrival, amt, t_date, bu_id, pi_id FROM (
        SELECT *, row_number() OVER (PARTITION BY id, arrival ORDER BY t_date DESC, amt DESC, bu_id DESC, pi_id DESC) AS rn
        FROM feed) WHERE rn = 1
    UNION ALL SELECT id, NULL, amt, t_date, bu_id, pi_id FROM ct
),
followed AS (
    SELECT *, row_number() OVER o AS step, lag(amt) OVER o AS old_amt, lag(t_date) OVER o AS old_t_date,
           lag(bu_id) OVER o AS old_bu_id, lag(pi_id) OVER o AS old_pi_id
    FROM told WINDOW o AS (PARTITION BY id ORDER BY arrival NULLS FIRST)
)
SELECT id, arrival AS changed_at, CASE WHEN step = 1 THEN 'insert' ELSE 'update' END AS change, amt, t_date, bu_id, pi_id,
       old_amt, old_t_date, old_bu_id, old_pi_id
FROM followed
WHERE arrival IS NOT NULL AND (step = 1 OR (amt, t_date, bu_id, pi_id) <> (old_amt, old_t_date, old_bu_id, old_pi_id))
"""

_MT_MEMBERS = "members AS (SELECT DISTINCT bu_id, pi_id, month FROM mt)"

CUSTOMER_MOVEMENT_SQL = _mt_prefix() + "," + _MT_MEMBERS + """,
months AS (SELECT DISTINCT b.bu_id, CAST(m.month AS DATE) AS month FROM (SELECT DISTINCT bu_id FROM mt) b,
           (SELECT unnest(generate_series((SELECT min(month) FROM mt), DATE '2025-12-01', INTERVAL 1 MONTH)) AS month) m),
stood AS (
    SELECT s.bu_id, s.month, m.pi_id, bool_or(m.month = s.month) AS now,
           bool_or(m.month < s.month AND m.month >= s.month - INTERVAL 12 MONTH) AS lately,
           bool_or(m.month < s.month - INTERVAL 12 MONTH) AS before,
           bool_or(m.month = s.month - INTERVAL 12 MONTH) AND NOT bool_or(m.month > s.month - INTERVAL 12 MONTH) AS lapsed
    FROM months s JOIN members m ON m.bu_id = s.bu_id AND m.month <= s.month GROUP BY ALL
),
counted AS (
    SELECT bu_id, month, count(*) FILTER (lately) AS lookback_count,
           count(*) FILTER (now AND NOT lately AND NOT before) AS n_new, count(*) FILTER (now AND lately) AS n_recurrent,
           count(*) FILTER (now AND NOT lately AND before) AS n_returned, count(*) FILTER (lapsed) AS n_lapsed
    FROM stood GROUP BY bu_id, month
)
SELECT * FROM counted WHERE n_new + n_recurrent + n_returned + n_lapsed > 0
"""

RATIO_BY_PERIOD_SQL = _mt_prefix() + "," + _MT_MEMBERS + """,
firsts AS (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2025-12-01', INTERVAL 3 MONTH)) AS DATE) AS first_month),
periods AS (
    SELECT first_month, CAST(first_month + INTERVAL 2 MONTH AS DATE) AS last_month FROM firsts
    UNION ALL SELECT first_month, CAST(first_month + INTERVAL 11 MONTH AS DATE) FROM firsts WHERE month(first_month) = 1
),
bought AS (SELECT DISTINCT p.*, m.bu_id, m.pi_id FROM periods p JOIN members m ON m.month BETWEEN p.first_month AND p.last_month)
SELECT bu_id, first_month, last_month, count(*) AS all_count, count(*) FILTER (r) AS recur_count,
       count(*) FILTER (r)::DOUBLE / count(*) AS rcr
FROM (SELECT b.*, EXISTS (SELECT 1 FROM members l WHERE l.bu_id = b.bu_id AND l.pi_id = b.pi_id AND l.month < b.first_month
                            AND l.month >= b.first_month - INTERVAL 12 MONTH) AS r FROM bought b)
GROUP BY ALL
"""

# The history resolved again for the closing of every month.
PUBLISHED_RATIOS_SQL = _mt_prefix() + "," + _MT_SERIES + """,
closings AS (SELECT DISTINCT CAST(date_trunc('month', tu) AS DATE) AS closing FROM versions WHERE tu < TIMESTAMP '2026-01-01'),
known AS (
    SELECT closing, bu_id, pi_id, CAST(date_trunc('month', tu) AS DATE) AS month
    FROM (SELECT c.closing, v.*, row_number() OVER (
              PARTITION BY c.closing, id ORDER BY seq DESC, arrival DESC, t_date DESC, amt DESC, bu_id DESC, pi_id DESC) AS rn
          FROM closings c JOIN versions v ON v.src = 0 AND timezone('UTC', v.arrival) < c.closing + INTERVAL 1 MONTH)
    WHERE rn = 1
),
members AS (SELECT DISTINCT * FROM known),
old AS (
    SELECT a.bu_id, a.month, count(*) AS all_count, count(*) FILTER (WHERE EXISTS (
               SELECT 1 FROM members l WHERE l.closing = a.closing AND l.bu_id = a.bu_id AND l.pi_id = a.pi_id
                 AND l.month >= a.month - INTERVAL 12 MONTH AND l.month < a.month)) AS recur_count
    FROM members a WHERE a.month = a.closing GROUP BY ALL
)
SELECT coalesce(o.bu_id, s.bu_id) AS bu_id, coalesce(o.month, s.month) AS month, o.all_count AS published_all_count,
       o.recur_count AS published_recur_count, o.recur_count::DOUBLE / o.all_count AS published_rcr,
       s.all_count, s.recur_count, s.recur_count::DOUBLE / s.all_count AS rcr
FROM old o FULL JOIN series s ON o.bu_id = s.bu_id AND o.month = s.month
WHERE coalesce(o.month, s.month) < DATE '2026-01-01'
"""
