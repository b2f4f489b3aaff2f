"""DuckDB SQL for the history reports. The connection time zone must be UTC."""

from airtally.queries.counts_sql import HLS_READINGS

MINUTE_VALUES = """
SELECT source, stream, method, date_trunc('minute', ts) AS minute_ts,
       arg_max(viewers, ts) AS viewers
FROM viewer_history
GROUP BY ALL
"""

PUBLISHED_VALUES = f"FROM ({MINUTE_VALUES}) WHERE method IN ('uid', 'live')"

VIEWER_DROP_ALERTS = f"""
WITH per_minute AS ({PUBLISHED_VALUES}),
judged AS (
    SELECT source, stream, method, minute_ts + to_minutes(ahead) AS minute_ts,
           avg(viewers) AS baseline
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS ahead FROM per_minute)
    GROUP BY 1, 2, 3, 4
    HAVING count(*) = 5
)
SELECT source, stream, method, minute_ts, coalesce(per_minute.viewers, 0) AS viewers, baseline,
       per_minute.viewers IS NULL AS vanished
FROM judged
LEFT JOIN per_minute USING (source, stream, method, minute_ts)
WHERE minute_ts <= (SELECT max(minute_ts) FROM per_minute)
  AND baseline >= 20
  AND coalesce(per_minute.viewers, 0) < baseline / 2
"""

TOTAL_VIEWERS_BY_MINUTE = f"""
SELECT minute_ts,
       sum(if(source = 'hls', viewers, 0))::BIGINT AS hls,
       sum(if(source = 'rtmp', viewers, 0))::BIGINT AS rtmp,
       sum(if(source = 'icecast', viewers, 0))::BIGINT AS icecast,
       sum(if(source = 'youtube', viewers, 0))::BIGINT AS youtube,
       sum(viewers)::BIGINT AS total
FROM ({MINUTE_VALUES})
WHERE (source = 'hls' AND method = 'uid')
   OR (source IN ('rtmp', 'icecast', 'youtube') AND method = 'live')
GROUP BY minute_ts
"""

DAILY_STREAM_SUMMARY = f"""
WITH per_day AS (
    SELECT minute_ts::DATE AS utc_day, source, stream, method,
           count(*) AS minutes,
           sum(viewers)::BIGINT AS viewer_minutes,
           median(viewers) AS median_viewers,
           max(viewers) AS peak_viewers,
           first(minute_ts ORDER BY viewers DESC, minute_ts) AS peak_minute
    FROM ({MINUTE_VALUES})
    GROUP BY ALL
)
SELECT per_day.*, viewer_minutes - week_before AS week_change
FROM per_day
LEFT JOIN (
    SELECT utc_day + 7 AS utc_day, source, stream, method, viewer_minutes AS week_before
    FROM per_day
) USING (utc_day, source, stream, method)
"""

TOP_STREAMS = f"""
SELECT utc_day, source,
       (row_number() OVER (rivals ORDER BY viewer_minutes DESC, stream))::INTEGER AS place,
       stream, viewer_minutes,
       viewer_minutes / nullif(sum(viewer_minutes) OVER rivals, 0) AS share
FROM (
    SELECT minute_ts::DATE AS utc_day, source, stream, sum(viewers)::BIGINT AS viewer_minutes
    FROM ({PUBLISHED_VALUES})
    GROUP BY ALL
)
WINDOW rivals AS (PARTITION BY utc_day, source)
QUALIFY place <= 10
"""

BROADCAST_SPANS = """
WITH marked AS (
    SELECT *,
           coalesce(ts >= lag(ts) OVER series + INTERVAL 30 MINUTE, true) AS opens,
           date_trunc('minute', ts) IS DISTINCT FROM date_trunc('minute', lead(ts) OVER series)
               AS ends_minute
    FROM viewer_history
    WHERE method IN ('uid', 'live')
    WINDOW series AS (PARTITION BY source, stream, method ORDER BY ts)
)
SELECT source, stream, method, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS readings,
       max(viewers) AS peak_viewers, first(ts ORDER BY viewers DESC, ts) AS peak_at,
       (sum(viewers) FILTER (ends_minute))::BIGINT AS viewer_minutes
FROM (
    SELECT *,
           sum(opens::INTEGER) OVER (PARTITION BY source, stream, method ORDER BY ts) AS broadcast
    FROM marked
)
GROUP BY source, stream, method, broadcast
"""

ZERO_FILLED_HISTORY = f"""
SELECT minute_ts, source, stream, coalesce(total, 0)::BIGINT AS viewers,
       total IS NOT NULL AS measured
FROM (
    SELECT unnest(range(day_ts, day_ts + INTERVAL 1 DAY, INTERVAL 1 MINUTE)) AS minute_ts,
           source, stream
    FROM (
        SELECT *,
               unnest((SELECT list(DISTINCT date_trunc('day', ts)) FROM viewer_history)) AS day_ts
        FROM required_series
    )
)
LEFT JOIN (
    SELECT minute_ts, source, if(source = 'youtube', 'live', stream) AS stream,
           sum(viewers) AS total
    FROM ({PUBLISHED_VALUES})
    GROUP BY 1, 2, 3
) USING (minute_ts, source, stream)
"""

WEEKLY_PROFILE = f"""
SELECT source, isodow(minute_ts)::INTEGER AS iso_weekday, hour(minute_ts)::INTEGER AS utc_hour,
       count(DISTINCT minute_ts::DATE) AS dates,
       sum(total)::BIGINT AS viewer_minutes,
       max(total)::BIGINT AS peak_viewers,
       viewer_minutes / (60 * dates) AS mean_viewers
FROM (SELECT source, minute_ts, sum(viewers) AS total FROM ({PUBLISHED_VALUES}) GROUP BY ALL)
GROUP BY source, iso_weekday, utc_hour
"""

UID_FROM_IP_FIT = f"""
SELECT stream, count(*) AS points, factor,
       1 - sum((uids - factor * ips) ** 2) / sum(uids ** 2) AS explained
FROM (
    SELECT *, sum(ips::DOUBLE * uids) OVER own / sum(ips ** 2) OVER own AS factor
    FROM ({HLS_READINGS})
    WHERE ips > 0 AND uids > 0
    WINDOW own AS (PARTITION BY stream)
)
GROUP BY stream, factor
"""
