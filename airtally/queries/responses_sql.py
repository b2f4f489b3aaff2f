"""DuckDB SQL for the queries over landed responses. The connection time zone must be UTC.

DuckDB has no XML reader, so RTMP pages are parsed with regular expressions. These only cover the
format that edge servers emit; the tests check unusual XML against a real parser instead.
"""


def _responses_sql(kind: str) -> str:
    return f"""
    SELECT DISTINCT *,
           CASE WHEN status_code IS NULL THEN 'no_response'
                WHEN status_code <> 200 THEN 'bad_status' END AS status_error,
           CASE WHEN json_valid(body) THEN body END AS document
    FROM status_polls
    WHERE kind = '{kind}'
    """


def _parse_integer_sql(text_expr: str) -> str:
    return f"CASE WHEN regexp_full_match({text_expr}, '[+-]?[0-9]+') THEN try_cast({text_expr} AS BIGINT) END"


def _child_text_sql(xml_expr: str, tag: str) -> str:
    text_expr = rf"regexp_extract({xml_expr}, '(?s)<{tag}>\s*(.*?)\s*</{tag}>', 1)"
    for entity, character in (("lt", "<"), ("gt", ">"), ("quot", '"'), ("amp", "&")):
        text_expr = f"replace({text_expr}, '&{entity};', '{character}')"
    return f"nullif({text_expr}, '')"


RTMP_PAGES = rf"""
SELECT *, coalesce(status_error, CASE WHEN NOT is_page THEN 'bad_body' END) AS page_error
FROM (
    SELECT *,
           coalesce(regexp_matches(body, '(?s)<rtmp>.*<server.*</rtmp>\s*$'), false) AS is_page,
           flatten([
               [{{'app': {_child_text_sql("application", "name")}, 'xml': element}}
                FOR element IN regexp_extract_all(application, '(?s)<stream>.*?</stream>')]
               FOR application IN regexp_extract_all(body, '(?s)<application>.*?</application>')
           ]) AS elements
    FROM ({_responses_sql("rtmp")})
)
"""

RTMP_STREAMS = f"""
WITH pages AS ({RTMP_PAGES})
SELECT tick_ts, endpoint, pos::INTEGER AS pos, element.app AS app,
       {_child_text_sql("element.xml", "name")} AS stream,
       {_parse_integer_sql(_child_text_sql("element.xml", "nclients"))} AS nclients,
       NULL::VARCHAR AS error
FROM (
    SELECT tick_ts, endpoint, generate_subscripts(elements, 1) AS pos, unnest(elements) AS element
    FROM pages WHERE page_error IS NULL
)
UNION ALL
SELECT tick_ts, endpoint, 0, NULL, NULL, NULL, page_error FROM pages WHERE page_error IS NOT NULL
"""

RTMP_RESPONSES = f"""
SELECT tick_ts, kind, endpoint, status_code, coalesce(page_error, field_error) AS error
FROM ({RTMP_PAGES})
LEFT JOIN (
    SELECT DISTINCT tick_ts, endpoint, 'bad_field' AS field_error
    FROM ({RTMP_STREAMS})
    WHERE app = 'live' AND (stream IS NULL OR nclients IS NULL)
) USING (tick_ts, endpoint)
"""

ICECAST_RESPONSES = f"""
SELECT *,
       coalesce(status_error, CASE
           WHEN json_type(document, '$.icestats') IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
           WHEN list_bool_or([
               json_type(mount, '$.listenurl') IS DISTINCT FROM 'VARCHAR'
               OR {_parse_integer_sql("json_extract(mount, '$.listeners')::VARCHAR")} IS NULL
               FOR mount IN mounts
           ]) THEN 'bad_field' END) AS error
FROM (
    SELECT *,
           CASE coalesce(json_type(document, '$.icestats.source'), 'ABSENT')
               WHEN 'ABSENT' THEN []
               WHEN 'ARRAY' THEN json_extract(document, '$.icestats.source[*]')
               ELSE [json_extract(document, '$.icestats.source')] END AS mounts
    FROM ({_responses_sql("icecast")})
)
"""

ICECAST_MOUNTS = f"""
WITH documents AS ({ICECAST_RESPONSES})
SELECT tick_ts, endpoint, pos::INTEGER AS pos,
       mount ->> 'listenurl' AS listenurl,
       string_split(listenurl, '/')[-1] AS stream,
       (mount ->> 'listeners')::BIGINT AS listeners,
       NULL::VARCHAR AS error
FROM (
    SELECT tick_ts, endpoint, generate_subscripts(mounts, 1) AS pos, unnest(mounts) AS mount
    FROM documents WHERE error IS NULL
)
UNION ALL
SELECT tick_ts, endpoint, 0, NULL, NULL, NULL, error FROM documents WHERE error IS NOT NULL
"""

SEARCH_RESPONSES = f"""
SELECT *,
       json_extract(document, '$.items[*]') AS items,
       coalesce(status_error, CASE
           WHEN json_type(document, '$.items') IS DISTINCT FROM 'ARRAY' THEN 'bad_body'
           WHEN list_bool_or([
               json_type(item, '$.id.videoId') IS DISTINCT FROM 'VARCHAR' FOR item IN items
           ]) THEN 'bad_field' END) AS error
FROM ({_responses_sql("youtube_search")})
"""

YOUTUBE_SEARCH_VIDEOS = f"""
WITH searches AS ({SEARCH_RESPONSES})
SELECT tick_ts, endpoint, min(pos)::INTEGER AS pos, item ->> '$.id.videoId' AS video,
       NULL::VARCHAR AS error
FROM (
    SELECT tick_ts, endpoint, generate_subscripts(items, 1) AS pos, unnest(items) AS item
    FROM searches WHERE error IS NULL
)
GROUP BY tick_ts, endpoint, video
UNION ALL
SELECT tick_ts, endpoint, 0, NULL, error FROM searches WHERE error IS NOT NULL
"""

VIDEO_RESPONSES = f"""
SELECT *,
       json_extract_string(document, '$.items[0].liveStreamingDetails.concurrentViewers') AS digits,
       {_parse_integer_sql("digits")} AS concurrent,
       coalesce(status_error, CASE
           WHEN json_type(document, '$.items') IS DISTINCT FROM 'ARRAY' THEN 'bad_body'
           WHEN json_array_length(document, '$.items') > 0 AND concurrent IS NULL THEN 'bad_field'
           END) AS error
FROM ({_responses_sql("youtube_video")})
"""

YOUTUBE_VIDEO_VIEWERS = f"""
SELECT tick_ts, endpoint AS video, CASE WHEN error IS NULL THEN concurrent END AS viewers, error
FROM ({VIDEO_RESPONSES})
"""

VALIDATED_RESPONSES = " UNION ALL ".join(
    f"""
    SELECT tick_ts, split_part(kind, '_', 1) AS source, kind, endpoint, status_code, error
    FROM ({responses})
    """
    for responses in (
        RTMP_RESPONSES,
        ICECAST_RESPONSES,
        SEARCH_RESPONSES,
        VIDEO_RESPONSES,
    )
)

POLL_ERRORS = f"SELECT * FROM ({VALIDATED_RESPONSES}) WHERE error IS NOT NULL"

RTMP_EDGE_VIEWERS = f"""
SELECT tick_ts, endpoint, stream,
       sum(nclients - 1)::BIGINT AS viewers,
       sum(nclients - 1) / sum(sum(nclients - 1)) OVER (PARTITION BY tick_ts, stream)
           AS stream_share
FROM ({RTMP_STREAMS})
SEMI JOIN (FROM ({RTMP_RESPONSES}) WHERE error IS NULL) USING (tick_ts, endpoint)
WHERE app = 'live' AND nclients > 1
GROUP BY tick_ts, endpoint, stream
"""

RTMP_COUNTS = f"""
SELECT tick_ts, stream, sum(viewers)::BIGINT AS viewers
FROM ({RTMP_EDGE_VIEWERS})
WHERE tick_ts NOT IN (SELECT tick_ts FROM ({RTMP_RESPONSES}) WHERE error IS NOT NULL)
GROUP BY tick_ts, stream
"""

COUNTED_MOUNTS = f"""
SELECT * FROM ({ICECAST_MOUNTS})
WHERE listeners > 0
QUALIFY pos = max(pos) OVER (PARTITION BY tick_ts, endpoint, stream)
"""

ICECAST_COUNTS = f"""
SELECT tick_ts, stream, sum(listeners)::BIGINT AS viewers
FROM ({COUNTED_MOUNTS})
WHERE tick_ts NOT IN (SELECT tick_ts FROM ({ICECAST_RESPONSES}) WHERE error IS NOT NULL)
GROUP BY tick_ts, stream
"""

YOUTUBE_BACKFILL = f"""
WITH lookups AS ({YOUTUBE_VIDEO_VIEWERS})
SELECT tick_ts, video AS stream, viewers,
       (sum(viewers) OVER (PARTITION BY tick_ts))::BIGINT AS tick_total
FROM lookups
WHERE viewers > 0 AND tick_ts NOT IN (SELECT tick_ts FROM lookups WHERE error IS NOT NULL)
"""

POLLED_COUNTS = f"""
SELECT tick_ts, 'rtmp' AS source, stream, viewers FROM ({RTMP_COUNTS})
UNION ALL SELECT tick_ts, 'icecast', stream, viewers FROM ({ICECAST_COUNTS})
UNION ALL SELECT tick_ts, 'youtube', stream, viewers FROM ({YOUTUBE_BACKFILL})
"""

POLLED_RUNS = f"""
SELECT tick_ts, source, count(*) AS responses, count(error) AS bad_responses
FROM ({VALIDATED_RESPONSES})
WHERE kind <> 'youtube_search'
GROUP BY tick_ts, source
"""

SOURCE_RUNS = f"""
SELECT tick_ts, source,
       coalesce(max(runs.responses), 0) AS responses,
       coalesce(max(runs.bad_responses), 0) AS bad_responses,
       count(stream) AS streams,
       coalesce(sum(counts.viewers), 0)::BIGINT AS viewers,
       CASE WHEN max(runs.responses) IS NULL THEN 'not_polled'
            WHEN max(runs.bad_responses) > 0 THEN 'failed'
            WHEN count(stream) = 0 THEN 'empty'
            ELSE 'ok' END AS state
FROM (SELECT tick_ts, unnest(['rtmp', 'icecast', 'youtube']) AS source FROM run_ticks)
LEFT JOIN ({POLLED_RUNS}) runs USING (tick_ts, source)
LEFT JOIN ({POLLED_COUNTS}) counts USING (tick_ts, source)
GROUP BY tick_ts, source
"""

WITHHELD_COUNTS = f"""
SELECT tick_ts, source, stream, sum(viewers)::BIGINT AS viewers, failed_endpoint, error
FROM (
    SELECT tick_ts, 'rtmp' AS source, stream, viewers FROM ({RTMP_EDGE_VIEWERS})
    UNION ALL SELECT tick_ts, 'icecast', stream, listeners FROM ({COUNTED_MOUNTS})
    UNION ALL SELECT tick_ts, 'youtube', video, viewers FROM ({YOUTUBE_VIDEO_VIEWERS})
)
JOIN (
    SELECT tick_ts, source, min(endpoint) AS failed_endpoint, arg_min(error, endpoint) AS error
    FROM ({POLL_ERRORS})
    WHERE kind <> 'youtube_search'
    GROUP BY tick_ts, source
) USING (tick_ts, source)
WHERE viewers > 0
GROUP BY ALL
"""

EDGE_BALANCE = f"""
SELECT tick_ts,
       count(*) FILTER (good) AS good_edges,
       count(*) FILTER (NOT good) AS bad_edges,
       count(*) FILTER (good AND carried = 0) AS idle_edges,
       sum(carried)::BIGINT AS viewers,
       first(endpoint ORDER BY carried DESC, endpoint) FILTER (carried > 0) AS busiest_edge,
       max(carried) / nullif(avg(carried) FILTER (good), 0) AS imbalance
FROM (
    SELECT tick_ts, endpoint, error IS NULL AS good, coalesce(sum(viewers), 0) AS carried
    FROM ({RTMP_RESPONSES})
    LEFT JOIN ({RTMP_EDGE_VIEWERS}) USING (tick_ts, endpoint)
    GROUP BY ALL
)
GROUP BY tick_ts
"""

ENDPOINT_OUTAGES = f"""
SELECT kind, endpoint, min(tick_ts) AS first_tick, max(tick_ts) AS last_tick,
       count(*) AS bad_responses, arg_min(error, tick_ts) AS first_error, recovered_at
FROM (
    SELECT *,
           min(tick_ts) FILTER (error IS NULL)
               OVER (PARTITION BY kind, endpoint ORDER BY tick_ts DESC) AS recovered_at
    FROM ({VALIDATED_RESPONSES})
)
WHERE error IS NOT NULL
GROUP BY kind, endpoint, recovered_at
"""

YOUTUBE_QUOTA_USE = """
SELECT *, day_units > 10000 AS over_quota
FROM (
    SELECT *, (sum(units) OVER (PARTITION BY tick_ts::DATE ORDER BY tick_ts))::BIGINT AS day_units
    FROM (
        SELECT tick_ts,
               count(DISTINCT endpoint) FILTER (kind = 'youtube_search') AS searches,
               count(DISTINCT endpoint) FILTER (kind = 'youtube_video') AS lookups,
               102 * searches + 2 * lookups AS units
        FROM status_polls
        WHERE kind IN ('youtube_search', 'youtube_video')
        GROUP BY tick_ts
    )
)
"""

BROADCAST_ONSET = f"""
SELECT tick_ts, stream, min(ts) AS first_seen, min(ts) > tick_ts - INTERVAL 5 MINUTE AS onset
FROM (
    SELECT tick_ts, stream, ts
    FROM run_ticks
    JOIN (
        SELECT ts, stream FROM viewer_history WHERE source = 'rtmp'
        UNION ALL SELECT tick_ts, stream FROM ({RTMP_COUNTS})
    ) ON ts > tick_ts - INTERVAL 30 MINUTE AND ts <= tick_ts
    UNION ALL SELECT tick_ts, 'tv-1080', NULL FROM run_ticks
)
GROUP BY tick_ts, stream
"""

# The recursive CTE processes one tick per iteration, with the snapshot's video list as its state.
YOUTUBE_DISCOVERY_STATES = f"""
WITH RECURSIVE facts AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY tick_ts) AS step, tick_ts, forced, onset,
           CASE WHEN searches_ok THEN coalesce(found, []) END AS found,
           coalesce(answered, []) AS answered,
           coalesce(watched, []) AS watched
    FROM run_ticks
    JOIN (FROM ({BROADCAST_ONSET}) WHERE stream = 'tv-1080') USING (tick_ts)
    LEFT JOIN (
        SELECT tick_ts, count(error) = 0 AS searches_ok FROM ({SEARCH_RESPONSES}) GROUP BY tick_ts
    ) USING (tick_ts)
    LEFT JOIN (
        SELECT tick_ts, list(DISTINCT video) AS found
        FROM ({YOUTUBE_SEARCH_VIDEOS}) GROUP BY tick_ts
    ) USING (tick_ts)
    LEFT JOIN (
        SELECT tick_ts,
               list(video) FILTER (error IS NULL) AS answered,
               list(video) FILTER (viewers > 0) AS watched
        FROM ({YOUTUBE_VIDEO_VIEWERS}) GROUP BY tick_ts
    ) USING (tick_ts)
),
walk AS (
    SELECT 0::BIGINT AS step, NULL::TIMESTAMPTZ AS tick_ts, NULL::BOOLEAN AS onset,
           NULL::BIGINT AS cached, NULL::VARCHAR AS search_reason, NULL::VARCHAR[] AS videos,
           NULL::BOOLEAN AS ok, coalesce(list({{'video': stream, 'ts': ts}}), []) AS kept
    FROM viewer_snapshot WHERE source = 'youtube'
    UNION ALL
    SELECT step, tick_ts, onset, len(fresh), reason, wanted, succeeded,
           CASE WHEN succeeded
                THEN [{{'video': id, 'ts': tick_ts}} FOR id IN list_intersect(wanted, watched)]
                ELSE kept END
    FROM (
        SELECT *,
               list_distinct([
                   entry.video FOR entry IN kept
                   IF entry.ts > tick_ts - INTERVAL 10 MINUTE AND entry.ts <= tick_ts
               ]) AS fresh,
               CASE WHEN minute(tick_ts) % 20 = 0 THEN 'schedule'
                    WHEN forced THEN 'forced'
                    WHEN onset AND len(fresh) = 0 THEN 'onset'
                    ELSE 'none' END AS reason,
               CASE WHEN reason = 'none' THEN fresh ELSE found END AS wanted,
               coalesce(list_has_all(answered, wanted), false) AS succeeded
        FROM (SELECT facts.*, kept FROM walk JOIN facts ON facts.step = walk.step + 1)
    )
)
SELECT * FROM walk WHERE step > 0
"""

RESOLVE_VIDEOS = f"""
SELECT tick_ts, unnest(videos) AS video, search_reason <> 'none' AS searched
FROM ({YOUTUBE_DISCOVERY_STATES})
WHERE ok
"""

YOUTUBE_COUNTS = f"""
SELECT tick_ts, video AS stream, viewers
FROM ({RESOLVE_VIDEOS})
JOIN ({YOUTUBE_VIDEO_VIEWERS}) USING (tick_ts, video)
WHERE viewers > 0
"""

YOUTUBE_DISCOVERY = f"""
SELECT tick_ts, onset, cached, search_reason, len(videos) AS listed, ok,
       coalesce(sum(counts.viewers), 0)::BIGINT AS viewers
FROM ({YOUTUBE_DISCOVERY_STATES})
LEFT JOIN ({YOUTUBE_COUNTS}) counts USING (tick_ts)
GROUP BY ALL
"""

YOUTUBE_UNNEEDED_REQUESTS = f"""
SELECT DISTINCT tick_ts, kind, endpoint, if(kind = 'youtube_search', 102, 2) AS units
FROM status_polls
JOIN ({YOUTUBE_DISCOVERY_STATES}) USING (tick_ts)
WHERE ok AND CASE kind WHEN 'youtube_search' THEN search_reason = 'none'
                       WHEN 'youtube_video' THEN NOT list_contains(videos, endpoint) END
"""
