"""DuckDB SQL equivalents of the viewer reports. Requires a UTC connection time zone."""

from airtally.queries.counts_sql import VALID_LOADS


def sessionize_sql(loads_sql: str) -> str:
    """Build SQL that groups the rows of ``loads_sql`` into viewing sessions."""
    return f"""
    SELECT stream, uid, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS loads,
           count(DISTINCT ip) AS addresses
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY stream, uid ORDER BY ts) AS number
        FROM (
            SELECT *,
                   ts > lag(ts) OVER (PARTITION BY stream, uid ORDER BY ts) + INTERVAL 60 SECOND
                       AS opens
            FROM (SELECT DISTINCT ts, ip, uid, stream FROM ({loads_sql}))
        )
    )
    GROUP BY stream, uid, number
    """


def _propagate_min_uid_sql(partition_expr: str) -> str:
    """Build SQL that labels uids connected by shared IPs with their minimum uid, per partition."""
    return f"""
    WITH RECURSIVE pairs AS MATERIALIZED (
        SELECT DISTINCT {partition_expr} AS cell, ip, uid FROM ({VALID_LOADS})
    ),
    labels(cell, uid, label) USING KEY (cell, uid) AS (
        SELECT DISTINCT cell, uid, uid FROM pairs
        UNION ALL
        SELECT cell, uid, min(offer)
        FROM (
            SELECT cell, ip, min(label) AS offer
            FROM labels JOIN pairs USING (cell, uid)
            GROUP BY cell, ip
        )
        JOIN pairs USING (cell, ip)
        JOIN recurring.labels USING (cell, uid)
        WHERE offer < label
        GROUP BY cell, uid
    )
    SELECT * FROM pairs JOIN labels USING (cell, uid)
    """


VIEWER_SESSIONS = sessionize_sql(VALID_LOADS)

PRESENCE = f"SELECT DISTINCT stream, uid, minute_ts FROM ({VALID_LOADS})"

PEAK_CURRENT_VIEWERS = f"""
SELECT stream, max(watching) AS peak_viewers, first(ts ORDER BY watching DESC, ts) AS peak_at,
       max(in_minute) AS minute_peak
FROM (
    SELECT stream, ts,
           count(DISTINCT uid) OVER (
               PARTITION BY stream ORDER BY epoch_us(ts)
               RANGE BETWEEN 60000000 PRECEDING AND CURRENT ROW
           ) AS watching,
           count(DISTINCT uid) OVER (PARTITION BY stream, minute_ts) AS in_minute
    FROM ({VALID_LOADS})
)
GROUP BY stream
"""

STREAM_SWITCHES = f"""
SELECT from_stream, stream AS to_stream, count(*) AS switches, count(DISTINCT uid) AS viewers,
       count(*) / sum(count(*)) OVER (PARTITION BY from_stream) AS share
FROM (
    SELECT *, lag(stream) OVER in_order AS from_stream, lag(ts) OVER in_order AS from_ts
    FROM (SELECT DISTINCT uid, ts, stream FROM ({VALID_LOADS}))
    WINDOW in_order AS (PARTITION BY uid ORDER BY ts, stream)
)
WHERE from_stream <> stream AND ts <= from_ts + INTERVAL 60 SECOND
GROUP BY from_stream, stream
"""

UNIQUE_REACH = f"""
SELECT ['stream_hour', 'stream', 'hour', 'all'][grouping(stream, hour_ts) + 1] AS grain,
       stream, hour_ts,
       count(DISTINCT ip) AS ips, count(DISTINCT uid) AS uids, count(DISTINCT (ip, uid)) AS pairs
FROM (SELECT *, date_trunc('hour', ts) AS hour_ts FROM ({VALID_LOADS}))
GROUP BY CUBE (stream, hour_ts)
HAVING count(*) > 0
"""

VIEWER_TURNOVER = f"""
WITH presence AS (
    SELECT *, minute_ts = min(minute_ts) OVER (PARTITION BY stream, uid) AS is_first
    FROM ({PRESENCE})
)
SELECT *, (sum(first_time) OVER (PARTITION BY stream ORDER BY minute_ts))::BIGINT AS reach
FROM (
    SELECT stream, minute_ts,
           count(presence.uid) AS viewers,
           count(*) FILTER (earlier.uid IS NULL) AS joined,
           count(*) FILTER (presence.uid IS NULL) AS departed,
           count(*) FILTER (is_first) AS first_time
    FROM presence
    FULL JOIN (SELECT stream, uid, minute_ts + INTERVAL 1 MINUTE AS minute_ts FROM presence) earlier
        USING (stream, uid, minute_ts)
    GROUP BY 1, 2
)
"""

RETENTION_CURVE = f"""
SELECT stream, minutes, count(*) AS viewers,
       count(*) / max(count(*)) OVER (PARTITION BY stream) AS share
FROM (SELECT stream, row_number() OVER (PARTITION BY stream, uid) AS minutes FROM ({PRESENCE}))
GROUP BY stream, minutes
"""

STREAM_OVERLAP = f"""
WITH members AS (
    SELECT stream, uid, count(*) OVER (PARTITION BY stream) AS viewers
    FROM (SELECT DISTINCT stream, uid FROM ({VALID_LOADS}))
)
SELECT a.stream AS stream_a, b.stream AS stream_b, count(*) AS shared,
       a.viewers AS viewers_a, b.viewers AS viewers_b,
       count(*) / (a.viewers + b.viewers - count(*)) AS jaccard
FROM members a
JOIN members b ON a.uid = b.uid AND a.stream < b.stream
GROUP BY a.stream, b.stream, a.viewers, b.viewers
"""

SHARED_ADDRESSES = f"""
WITH loads AS ({VALID_LOADS})
SELECT ip, uids, streams, max(crowd) AS peak_uids,
       first(minute_ts ORDER BY crowd DESC, minute_ts) AS peak_minute,
       sum(crowd - 1)::BIGINT AS hidden_viewer_minutes
FROM (SELECT ip, stream, minute_ts, count(DISTINCT uid) AS crowd FROM loads GROUP BY ALL)
JOIN (
    SELECT ip, count(DISTINCT uid) AS uids, count(DISTINCT stream) AS streams FROM loads GROUP BY ip
) USING (ip)
GROUP BY ip, uids, streams
HAVING max(crowd) > 1
"""

HEAVY_ADDRESSES = f"""
SELECT hour_ts, ip, count(*) AS requests,
       (sum(count(*)) OVER (PARTITION BY hour_ts))::BIGINT AS hour_requests
FROM (SELECT date_trunc('hour', ts) AS hour_ts, ip FROM ({VALID_LOADS}))
GROUP BY hour_ts, ip
QUALIFY 100 * requests >= hour_requests
"""

VIEWER_IDENTITY_GROUPS = f"""
SELECT DISTINCT uid, label AS group_uid,
       count(DISTINCT uid) OVER (PARTITION BY label) AS group_uids,
       count(DISTINCT ip) OVER (PARTITION BY label) AS group_addresses
FROM ({_propagate_min_uid_sql("0")})
"""

LINKED_MINUTE_VIEWERS = f"""
SELECT cell.stream AS stream, cell.minute_ts AS minute_ts, count(DISTINCT label) AS linked,
       count(DISTINCT ip) AS ips, count(DISTINCT uid) AS uids, count(*) AS pairs
FROM ({_propagate_min_uid_sql("struct_pack(stream, minute_ts)")})
GROUP BY 1, 2
"""
