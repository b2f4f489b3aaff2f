"""DuckDB SQL for the expected output of the batch jobs. The connection time zone must be UTC."""

from datetime import datetime

from airtally.queries.counts_sql import (
    CURRENT_VIEWERS,
    MINUTE_VIEWERS,
    VALID_LOADS,
    minute_history_sql,
)
from airtally.queries.responses_sql import (
    ICECAST_COUNTS,
    POLLED_COUNTS,
    POLLED_RUNS,
    RTMP_COUNTS,
    YOUTUBE_COUNTS,
    YOUTUBE_DISCOVERY_STATES,
)
from airtally.queries.studio import DRY_RUN_AT, RUN_AT, SCRUB_AT

PURGE_CUTOFF = f"TIMESTAMPTZ '{RUN_AT}' - INTERVAL 12 HOUR"


def single_tick_sql(as_of: datetime, query: str) -> str:
    """Build SQL that runs ``query`` with ``as_of`` as the only tick and ``forced`` set to false."""
    return f"""
    WITH run_ticks AS (SELECT TIMESTAMPTZ '{as_of}' AS tick_ts, false AS forced),
    status_polls AS (FROM main.status_polls WHERE tick_ts = TIMESTAMPTZ '{as_of}')
    FROM ({query})
    """


def merge_by_priority_sql(*history_queries: str) -> str:
    """Build SQL that unions history queries and deduplicates by key, preferring earlier queries."""
    ranked_queries = (
        f"SELECT *, {rank} AS rank FROM ({query})"
        for rank, query in enumerate(history_queries)
    )
    return f"""
    SELECT ts, source, stream, method, arg_min(viewers, rank) AS viewers
    FROM ({" UNION ALL BY NAME ".join(ranked_queries)})
    GROUP BY ts, source, stream, method
    """


def live_history_sql(counts_query: str) -> str:
    """Build SQL that maps polled counts to the history schema."""
    return f"SELECT tick_ts AS ts, source, stream, 'live' AS method, viewers FROM ({counts_query})"


def replace_snapshot_sql(history_query: str, successful_runs_query: str) -> str:
    """Build SQL that replaces each source's snapshot rows with its latest successful run."""
    return f"""
    WITH newest AS (SELECT source, max(tick_ts) AS ts FROM ({successful_runs_query}) GROUP BY source)
    SELECT source, stream, method, ts, viewers FROM viewer_snapshot ANTI JOIN newest USING (source)
    UNION ALL
    SELECT source, stream, method, ts, viewers FROM ({history_query}) SEMI JOIN newest USING (source, ts)
    """


def union_history_and_snapshot_sql(history_query: str, snapshot_query: str) -> str:
    """Build SQL that unions history and snapshot rows, labelled by a ``stored_in`` column."""
    return f"""
    SELECT 'history' AS stored_in, ts, source, stream, method, viewers FROM ({history_query})
    UNION ALL SELECT 'snapshot', ts, source, stream, method, viewers FROM ({snapshot_query})
    """


def _published_metrics_sql(counts_query: str) -> str:
    return f"""
    SELECT *,
           printf('"studio" trapper.streams.viewers[%s,%s] %d', source, stream, viewers) AS line
    FROM (
        SELECT tick_ts, source, stream, sum(viewers)::BIGINT AS viewers
        FROM (
            SELECT tick_ts, source, if(source = 'youtube', 'live', stream) AS stream, viewers
            FROM ({counts_query}) SEMI JOIN run_ticks USING (tick_ts)
            UNION ALL
            SELECT tick_ts, 'hls', stream, viewers FROM ({CURRENT_VIEWERS}) WHERE method = 'uid'
            UNION ALL
            SELECT tick_ts, series.source, series.stream, 0
            FROM (
                SELECT tick_ts, unnest((SELECT list(pair) FROM required_series pair)) AS series
                FROM run_ticks
            )
        )
        GROUP BY tick_ts, source, stream
    )
    """


# Polled counts, with YouTube limited to the discovered videos rather than all landed responses.
COUNTS_WITH_DISCOVERY = f"""
SELECT * FROM ({POLLED_COUNTS}) WHERE source <> 'youtube'
UNION ALL SELECT tick_ts, 'youtube', stream, viewers FROM ({YOUTUBE_COUNTS})
"""

SUCCESSFUL_RUNS_WITH_DISCOVERY = f"""
SELECT tick_ts, source FROM ({POLLED_RUNS}) WHERE source <> 'youtube' AND bad_responses = 0
UNION ALL SELECT tick_ts, 'youtube' FROM ({YOUTUBE_DISCOVERY_STATES}) WHERE ok
"""

HLS_TICK_ROWS = f"""
SELECT tick_ts AS ts, 'hls' AS source, stream, method, viewers FROM ({CURRENT_VIEWERS})
"""

HLS_RUNS = "SELECT tick_ts, 'hls' AS source FROM run_ticks"

ALL_SUCCESSFUL_RUNS = f"{HLS_RUNS} UNION ALL {SUCCESSFUL_RUNS_WITH_DISCOVERY}"

SNAPSHOT_AFTER_RUN = replace_snapshot_sql(
    f"{HLS_TICK_ROWS} UNION ALL {live_history_sql(COUNTS_WITH_DISCOVERY)}",
    ALL_SUCCESSFUL_RUNS,
)

CATCH_UP_RUNS = _published_metrics_sql(f"""
{COUNTS_WITH_DISCOVERY}
UNION ALL SELECT tick_ts, 'youtube', 'live', 0 FROM ({YOUTUBE_DISCOVERY_STATES}) WHERE ok
""")

MINUTE_RUN = single_tick_sql(RUN_AT, CATCH_UP_RUNS)

MINUTE_RUN_DRY = single_tick_sql(
    DRY_RUN_AT,
    f"""
    SELECT source, stream, method, earlier.viewers AS old_viewers, later.viewers AS new_viewers,
           CASE WHEN source NOT IN (SELECT source FROM ({ALL_SUCCESSFUL_RUNS})) THEN 'keep'
                WHEN earlier.viewers IS NULL THEN 'insert'
                WHEN later.viewers IS NULL THEN 'delete'
                ELSE 'update' END AS planned
    FROM viewer_snapshot earlier
    FULL JOIN ({SNAPSHOT_AFTER_RUN}) later USING (source, stream, method)
    """,
)

RESUME_AFTER_STOP = single_tick_sql(
    RUN_AT,
    union_history_and_snapshot_sql(
        merge_by_priority_sql(
            MINUTE_VIEWERS,
            "FROM viewer_history",
            live_history_sql(COUNTS_WITH_DISCOVERY),
        ),
        SNAPSHOT_AFTER_RUN,
    ),
)

RECOUNTED_HISTORY = merge_by_priority_sql(MINUTE_VIEWERS, "FROM viewer_history")

HLS_COLLECT = f"""
FROM ({union_history_and_snapshot_sql(RECOUNTED_HISTORY, replace_snapshot_sql(HLS_TICK_ROWS, HLS_RUNS))})
WHERE source = 'hls'
"""

RTMP_COLLECT = RTMP_COUNTS

ICECAST_COLLECT = ICECAST_COUNTS

YOUTUBE_COLLECT = YOUTUBE_COUNTS

STRICT_COLLECT = f"""
SELECT tick_ts, source, stream, viewers, bad_by_end_of_tick = 0 AS published
FROM ({POLLED_COUNTS})
JOIN (
    SELECT tick_ts, source,
           sum(bad_responses) OVER (ORDER BY tick_ts, source = 'icecast') AS bad_so_far,
           sum(bad_responses) OVER (ORDER BY tick_ts) AS bad_by_end_of_tick
    FROM ({POLLED_RUNS})
    WHERE source <> 'youtube'
) USING (tick_ts, source)
WHERE bad_so_far = 0
"""

PUBLISH_METRIC_LINES = _published_metrics_sql(POLLED_COUNTS)

BACKFILL_HISTORY = merge_by_priority_sql(
    RECOUNTED_HISTORY, live_history_sql(POLLED_COUNTS)
)

REPLACE_SNAPSHOT = replace_snapshot_sql(
    live_history_sql(POLLED_COUNTS), f"FROM ({POLLED_RUNS}) WHERE bad_responses = 0"
)

PURGE_LOADS = f"SELECT * FROM playlist_loads WHERE ts >= {PURGE_CUTOFF}"

MERGE_HISTORY_KEEP_MAX = f"""
SELECT ts, stream, method, kept.viewers AS stored_viewers, recount.viewers AS recounted_viewers,
       greatest(kept.viewers, recount.viewers) AS viewers
FROM (FROM viewer_history WHERE source = 'hls') kept
FULL JOIN ({minute_history_sql(f"{VALID_LOADS} AND ts >= {PURGE_CUTOFF}")}) recount
    USING (ts, stream, method)
"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_CSV_RECORD_PATTERN = f"^{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}$"
_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?[+-]\d\d(:[0-5]\d)?"
)

INGEST_LOAD_DUMPS = f"""
WITH split AS (
    SELECT *,
           [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) FOR field IN [
               regexp_extract(raw_line, '{_CSV_RECORD_PATTERN}', 1), regexp_extract(raw_line, '{_CSV_RECORD_PATTERN}', 2),
               regexp_extract(raw_line, '{_CSV_RECORD_PATTERN}', 3), regexp_extract(raw_line, '{_CSV_RECORD_PATTERN}', 4)
           ]] AS fields
    FROM load_dump_lines
),
judged AS (
    SELECT *,
           if(regexp_full_match(fields[1], '{_TIMESTAMP_PATTERN}'), try_cast(fields[1] AS TIMESTAMPTZ), NULL)
               AS t,
           if(regexp_full_match(fields[3], '-?[0-9]+'), try_cast(fields[3] AS BIGINT), NULL) AS id,
           CASE WHEN coalesce(raw_line, '') = '' THEN 'blank'
                WHEN raw_line = 'ts,ip,uid,stream' THEN 'header'
                WHEN NOT regexp_matches(raw_line, '{_CSV_RECORD_PATTERN}') THEN 'malformed'
                WHEN list_contains(fields, '') THEN 'missing'
                WHEN t IS NULL THEN 'bad_ts'
                WHEN id IS NULL THEN 'bad_uid' END AS fault,
           if(fault IS NULL, {{'ts': t, 'ip': fields[2], 'uid': id, 'stream': fields[4]}}, NULL)
               AS parsed
    FROM split
)
SELECT line_id, file_name,
       coalesce(fault, if(line_id = min(line_id) OVER (PARTITION BY parsed), 'loaded', 'duplicate'))
           AS outcome,
       parsed.ts AS ts, parsed.ip AS ip, parsed.uid AS uid, parsed.stream AS stream
FROM judged
"""

IMPORT_COUNTS = """
SELECT ts, source, stream, method, coalesce(winner.viewers, kept.viewers) AS viewers,
       CASE WHEN kept.viewers IS NULL THEN 'inserted'
            WHEN kept.viewers <> winner.viewers THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM viewer_history kept
FULL JOIN (
    SELECT * FROM incoming_counts
    WHERE ts IS NOT NULL AND stream IS NOT NULL AND viewers IS NOT NULL
      AND source IN ('hls', 'rtmp', 'icecast', 'youtube')
      AND method IN ('ip', 'uid', 'ip+uid', 'live')
    QUALIFY row_id = max(row_id) OVER (PARTITION BY ts, source, stream, method)
) winner USING (ts, source, stream, method)
"""

SCRUB_RESPONSE_ADDRESSES = f"""
SELECT tick_ts, kind, endpoint, status_code,
       if(kind = 'rtmp' AND tick_ts < TIMESTAMPTZ '{SCRUB_AT}' - INTERVAL 12 HOUR,
          array_to_string(
              [split_part(part, '<address>', 1) || if(contains(part, '<address>'), '<address>', '')
               FOR part IN string_split(body, '</address>')],
              '</address>'
          ),
          body) AS body
FROM status_polls
"""
