"""Reference DuckDB SQL for the HLS counts and data quality checks. Requires a UTC connection."""

VALID_LOADS = """
SELECT *, date_trunc('minute', ts) AS minute_ts
FROM playlist_loads
WHERE ts IS NOT NULL AND ip IS NOT NULL AND uid IS NOT NULL AND stream IS NOT NULL
"""


def viewers_by_method_sql(loads_sql: str, keys: str) -> str:
    """Build SQL that counts distinct viewers in ``loads_sql`` by ``keys``, one row per method."""
    return f"""
    SELECT {keys},
           unnest(['ip', 'uid', 'ip+uid']) AS method,
           unnest([count(DISTINCT ip), count(DISTINCT uid), count(DISTINCT (ip, uid))]) AS viewers
    FROM ({loads_sql})
    GROUP BY {keys}
    """


def minute_history_sql(loads_sql: str) -> str:
    """Build SQL that aggregates ``loads_sql`` into per-minute HLS history rows."""
    return f"""
    SELECT minute_ts AS ts, 'hls' AS source, stream, method, viewers
    FROM ({viewers_by_method_sql(loads_sql, "minute_ts, stream")})
    """


MINUTE_VIEWERS = minute_history_sql(VALID_LOADS)

TRAILING_LOADS = f"""
SELECT tick_ts, loads.*
FROM run_ticks
JOIN ({VALID_LOADS}) loads ON ts BETWEEN tick_ts - INTERVAL 60 SECOND AND tick_ts
"""

CURRENT_VIEWERS = viewers_by_method_sql(TRAILING_LOADS, "tick_ts, stream")

FRESH_SNAPSHOT = """
SELECT tick_ts, source, stream, method, ts, viewers,
       CASE source WHEN 'hls' THEN 'metric' ELSE 'cached_video' END AS used_as
FROM run_ticks
JOIN viewer_snapshot ON ts > tick_ts - INTERVAL 10 MINUTE AND ts <= tick_ts
WHERE source = 'youtube' OR (source = 'hls' AND method = 'uid')
"""

LOAD_VIOLATIONS = """
SELECT *
FROM (
    SELECT ts, ip, uid, stream,
           count(*) AS copies,
           ts IS NULL OR ip IS NULL OR uid IS NULL OR stream IS NULL AS has_null,
           count(*) > 1 AS repeated,
           coalesce(length(ip) > 45, false) AS ip_too_long,
           coalesce(length(stream) > 10, false) AS stream_too_long
    FROM playlist_loads
    GROUP BY ts, ip, uid, stream
)
WHERE has_null OR repeated OR ip_too_long OR stream_too_long
"""

COUNT_VIOLATIONS = """
SELECT * EXCLUDE (has_key)
FROM (
    SELECT row_id,
           NOT (ts IS NULL OR source IS NULL OR stream IS NULL OR method IS NULL) AS has_key,
           NOT has_key OR viewers IS NULL AS has_null,
           coalesce(source NOT IN ('hls', 'rtmp', 'icecast', 'youtube'), false) AS bad_source,
           coalesce(method NOT IN ('ip', 'uid', 'ip+uid', 'live'), false) AS bad_method,
           has_key AND count(*) OVER (PARTITION BY ts, source, stream, method) > 1 AS repeated_key,
           coalesce(length(stream) > 16, false) AS stream_too_long,
           coalesce(viewers NOT BETWEEN -32768 AND 32767, false) AS count_out_of_range
    FROM incoming_counts
)
WHERE has_null OR bad_source OR bad_method OR repeated_key OR stream_too_long OR count_out_of_range
"""

HISTORY_RECONCILE = f"""
WITH recount AS ({MINUTE_VIEWERS}),
audited AS (
    SELECT * FROM viewer_history
    WHERE source = 'hls'
      AND ts BETWEEN (SELECT min(ts) FROM recount) AND (SELECT max(ts) FROM recount)
)
SELECT ts, stream, method, audited.viewers AS stored_viewers, recount.viewers AS recounted_viewers,
       CASE WHEN audited.viewers IS NULL THEN 'not_stored'
            WHEN recount.viewers IS NULL THEN 'not_in_log'
            WHEN audited.viewers < recount.viewers THEN 'stored_low'
            ELSE 'stored_high' END AS finding
FROM audited FULL JOIN recount USING (ts, stream, method)
WHERE audited.viewers IS DISTINCT FROM recount.viewers
"""

LATE_LOAD_IMPACT = f"""
SELECT stream, minute_ts,
       count(*) AS viewers,
       count(*) FILTER (known_at <= minute_ts + INTERVAL 1 MINUTE) AS known_at_close,
       count(*) FILTER (known_at <= minute_ts + INTERVAL 11 MINUTE) AS known_after_10m,
       count(*) FILTER (known_at <= minute_ts + INTERVAL 721 MINUTE) AS known_after_12h,
       max(known_at) AS settled_at
FROM (SELECT stream, minute_ts, uid, min(landed_at) AS known_at FROM ({VALID_LOADS}) GROUP BY ALL)
GROUP BY stream, minute_ts
"""

HLS_READINGS = """
SELECT stream, ts,
       max(viewers) FILTER (method = 'ip') AS ips,
       max(viewers) FILTER (method = 'uid') AS uids,
       max(viewers) FILTER (method = 'ip+uid') AS pairs
FROM viewer_history
WHERE source = 'hls'
GROUP BY stream, ts
"""

METHOD_GAP = f"""
SELECT ts::DATE AS utc_day, stream,
       count(*) AS readings,
       sum(ips)::BIGINT AS ip_sum,
       sum(uids)::BIGINT AS uid_sum,
       sum(pairs)::BIGINT AS pair_sum,
       count(*) FILTER (ips < uids) AS ip_below_uid,
       count(*) FILTER (ips > uids) AS ip_above_uid,
       max(greatest(ips, uids, pairs) - least(ips, uids, pairs)) AS max_spread,
       sum(ips) / nullif(sum(uids), 0) AS ip_per_uid
FROM ({HLS_READINGS})
WHERE ips IS NOT NULL AND uids IS NOT NULL AND pairs IS NOT NULL
GROUP BY utc_day, stream
"""
