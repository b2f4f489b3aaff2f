"""DuckDB SQL for the streaming jobs' expected final results. Requires a UTC connection time zone."""

from airtally.queries.counts_sql import (
    TRAILING_LOADS,
    VALID_LOADS,
    minute_history_sql,
    viewers_by_method_sql,
)
from airtally.queries.runs_sql import (
    COUNTS_WITH_DISCOVERY,
    SUCCESSFUL_RUNS_WITH_DISCOVERY,
    live_history_sql,
    replace_snapshot_sql,
    union_history_and_snapshot_sql,
)
from airtally.queries.viewers_sql import sessionize_sql

ACCEPTED_LOADS = f"{VALID_LOADS} AND landed_at <= ts + INTERVAL 12 HOUR"

STREAM_INGEST_LOADS = f"""
SELECT ts, ip, uid, stream, min(landed_at) AS landed_at FROM ({ACCEPTED_LOADS}) GROUP BY ALL
"""

STREAM_MINUTE_VIEWERS = minute_history_sql(ACCEPTED_LOADS)

STREAM_LATE_CORRECTIONS = f"""
SELECT ts, stream, method, coalesce(counted.viewers, initial.viewers) AS viewers,
       initial.viewers AS initial_viewers
FROM (FROM viewer_history WHERE source = 'hls') initial
FULL JOIN ({STREAM_MINUTE_VIEWERS}) counted USING (ts, stream, method)
"""

STREAM_CURRENT_VIEWERS = viewers_by_method_sql(
    f"{TRAILING_LOADS} WHERE landed_at <= tick_ts", "tick_ts, stream"
)

_ADDED_ROWS = "FROM live ANTI JOIN viewer_history USING (ts, source, stream, method)"

STREAM_LIVE_COUNTS = f"""
WITH status_polls AS (FROM main.status_polls SEMI JOIN run_ticks USING (tick_ts)),
live AS ({live_history_sql(COUNTS_WITH_DISCOVERY)})
{union_history_and_snapshot_sql(_ADDED_ROWS, replace_snapshot_sql("FROM live", SUCCESSFUL_RUNS_WITH_DISCOVERY))}
"""

STREAM_VIEWER_SESSIONS = (
    f"SELECT * EXCLUDE (addresses) FROM ({sessionize_sql(ACCEPTED_LOADS)})"
)

STREAM_BROADCAST_STARTS = """
SELECT stream, ts AS started_at, lag(ts) OVER (PARTITION BY stream ORDER BY ts) AS last_seen
FROM (SELECT DISTINCT stream, ts FROM viewer_history WHERE source = 'rtmp')
QUALIFY last_seen IS NULL OR last_seen <= ts - INTERVAL 30 MINUTE
"""
