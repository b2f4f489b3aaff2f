"""Tests for report queries on synthetic edge cases, with hand-computed expected results."""

from datetime import date

import pytest

from airtally.functions.clock import HOUR, MICROSECOND, MINUTE
from airtally.queries import counts, history, responses, viewers
from tests.support import (
    at,
    make_icecast_document,
    rows,
    make_rtmp_page,
    make_search_response,
    make_video_response,
    write_landed,
)

NOON = at("12:00")
NEXT = at("12:01")
THIRD = at("12:02")
FRIDAY = date(2025, 3, 14)
WEEK_BEFORE = date(2025, 3, 7)


@pytest.fixture
def ask(spark, tmp_path):
    return lambda query, **tables: query(spark, write_landed(tmp_path, **tables))


def load(ts, ip, uid, stream="tv", landed_at=None):
    return (ts, ip, uid, stream, landed_at or ts or NOON)


def hls(ts, **counts_by_method):
    return [
        (ts, "hls", "tv", method.replace("_", "+"), n)
        for method, n in counts_by_method.items()
    ]


def test_load_violations(ask):
    valid_loads = [load(NOON, "i" * 45, 1, "é" * 10), load(NOON, "", 1, "")]
    invalid_loads = [
        load(NOON, "a", 1),
        load(NOON, "a", 1, landed_at=NEXT),
        load(NOON, "b", 1, " " * 11),
        load(NOON, "i" * 46, 1),
        *[load(None, None, 1)] * 2,
    ]
    assert rows(
        ask(counts.load_violations, playlist_loads=valid_loads + invalid_loads)
    ) == [
        (NOON, "a", 1, "tv", 2, False, True, False, False),
        (NOON, "b", 1, " " * 11, 1, False, False, False, True),
        (NOON, "i" * 46, 1, "tv", 1, False, False, True, False),
        (None, None, 1, "tv", 2, True, True, False, False),
    ]


def test_count_violations(ask):
    incoming_rows = [
        (1, NOON, "rtmp", "s" * 16, "ip", 32_767),
        (2, NOON, "hls", "a", "live", -32_768),
        (3, NOON, "HLS", "s" * 17, "uid ", 32_768),
        (4, NOON, "hls", "b", "ip", 1),
        (5, NOON, "hls", "b", "ip", -32_769),
        (6, NOON, None, "c", "ip", 1),
        (7, NOON, None, "c", "ip", 1),
    ]
    assert rows(ask(counts.count_violations, incoming_counts=incoming_rows)) == [
        (3, False, True, True, False, True, True),
        (4, False, False, False, True, False, False),
        (5, False, False, False, True, False, True),
        (6, True, False, False, False, False, False),
        (7, True, False, False, False, False, False),
    ]


def test_history_reconcile(ask):
    loads = [load(NOON, "a", 1), load(NOON, "a", 2), load(THIRD, "a", 1)]
    history_rows = [
        *hls(NOON - MINUTE, uid=9),
        *hls(NOON, ip=1, uid=1, ip_uid=3),
        *hls(NEXT, uid=4),
        *hls(THIRD, ip=1, uid=1),
        *hls(THIRD + MICROSECOND, uid=9),
    ]
    assert rows(
        ask(counts.history_reconcile, playlist_loads=loads, viewer_history=history_rows)
    ) == [
        (NOON, "tv", "ip+uid", 3, 2, "stored_high"),
        (NOON, "tv", "uid", 1, 2, "stored_low"),
        (NEXT, "tv", "uid", 4, None, "not_in_log"),
        (THIRD, "tv", "ip+uid", None, 1, "not_stored"),
    ]


def test_late_load_impact(ask):
    cutoffs = [NEXT, NEXT + 10 * MINUTE, NEXT + 12 * HOUR]
    arrival_times = [*cutoffs, *(cutoff + MICROSECOND for cutoff in cutoffs)]
    loads = [
        load(NOON, "a", uid, landed_at=arrival_ts)
        for uid, arrival_ts in enumerate(arrival_times)
    ]
    loads.append(load(NOON, "a", 0, landed_at=NEXT + 20 * HOUR))
    assert rows(ask(counts.late_load_impact, playlist_loads=loads)) == [
        ("tv", NOON, 6, 1, 3, 5, arrival_times[-1])
    ]


def test_method_gap_and_uid_from_ip_fit(ask):
    history_rows = (
        hls(NOON, ip=1, uid=3, ip_uid=5)
        + hls(NEXT, ip=2, uid=1, ip_uid=2)
        + hls(THIRD, ip=9)
    )
    assert rows(ask(counts.method_gap, viewer_history=history_rows)) == [
        (FRIDAY, "tv", 2, 3, 4, 7, 1, 1, 4, 0.75)
    ]
    assert rows(ask(history.uid_from_ip_fit, viewer_history=history_rows)) == [
        ("tv", 2, 1.0, 0.5)
    ]


def test_edge_reports_source_runs_and_withheld_counts(ask):
    tables = {
        "run_ticks": [(NOON, False)],
        "status_polls": [
            (NOON, "rtmp", "b", 200, make_rtmp_page(live=[("tv", 4)])),
            (NOON, "rtmp", "a", 200, make_rtmp_page(live=[("tv", 2), ("radio", 3)])),
            (NOON, "rtmp", "idle", 200, make_rtmp_page(live=[("tv", 1)])),
            (NOON, "rtmp", "down", 503, make_rtmp_page(live=[("tv", 99)])),
            (NOON, "icecast", "cast", 200, make_icecast_document(("radio", 0))),
            (NEXT, "rtmp", "down", None, None),
        ],
    }
    assert rows(ask(responses.rtmp_edge_viewers, **tables)) == [
        (NOON, "a", "radio", 2, 1.0),
        (NOON, "a", "tv", 1, 0.25),
        (NOON, "b", "tv", 3, 0.75),
    ]
    assert rows(ask(responses.edge_balance, **tables)) == [
        (NOON, 3, 1, 1, 6, "a", 1.5),
        (NEXT, 0, 1, 0, 0, None, None),
    ]
    assert rows(ask(responses.source_runs, **tables)) == [
        (NOON, "icecast", 1, 0, 0, 0, "empty"),
        (NOON, "rtmp", 4, 1, 0, 0, "failed"),
        (NOON, "youtube", 0, 0, 0, 0, "not_polled"),
    ]
    assert rows(
        ask(responses.withheld_counts, **tables), "source", "stream", "viewers"
    ) == [
        ("rtmp", "radio", 2),
        ("rtmp", "tv", 4),
    ]


def test_youtube_quota_use(ask):
    midnight = at("00:00", 15)
    end_of_day = at("23:59:59.999999")
    polls = [
        (NOON, "youtube_search", str(channel), None, None) for channel in range(98)
    ] * 2
    polls += [
        (tick, "youtube_video", "a", 403, None)
        for tick in (NOON, NEXT, end_of_day, midnight)
    ]
    assert rows(ask(responses.youtube_quota_use, status_polls=polls)) == [
        (NOON, 98, 1, 9_998, 9_998, False),
        (NEXT, 0, 1, 2, 10_000, False),
        (end_of_day, 0, 1, 2, 10_002, True),
        (midnight, 0, 1, 2, 2, False),
    ]


def test_resolve_videos_and_youtube_unneeded_requests(ask):
    tables = {
        "run_ticks": [(NOON, False), (NEXT, False), (THIRD, False)],
        "status_polls": [
            (NOON, "youtube_search", "channel", 200, make_search_response("a", "b")),
            (NOON, "youtube_video", "a", 200, make_video_response(5)),
            (NOON, "youtube_video", "b", 200, make_video_response(0)),
            (NEXT, "youtube_search", "channel", 200, make_search_response("b")),
            (NEXT, "youtube_video", "a", 200, make_video_response(5)),
            (NEXT, "youtube_video", "b", 200, make_video_response(7)),
            (THIRD, "youtube_video", "b", 200, make_video_response(7)),
        ],
    }
    assert rows(ask(responses.resolve_videos, **tables)) == [
        (NOON, "a", True),
        (NOON, "b", True),
        (NEXT, "a", False),
    ]
    assert rows(ask(responses.youtube_unneeded_requests, **tables)) == [
        (NEXT, "youtube_search", "channel", 102),
        (NEXT, "youtube_video", "b", 2),
    ]


HISTORY_ROWS = [
    (at("12:59", 7), "rtmp", "tv", "live", 15),
    (at("12:00:02"), "rtmp", "tv", "live", 99),
    (at("12:00:40"), "rtmp", "tv", "live", 6),
    (at("12:01:02"), "rtmp", "tv", "live", 6),
    (at("12:02:02"), "rtmp", "tv", "live", 1),
    (at("12:04:02"), "rtmp", "tv", "live", 2),
    (at("12:00:02"), "youtube", "a", "live", 10),
    (at("12:00:02"), "youtube", "b", "live", 20),
    *hls(NOON, ip=70, uid=100, ip_uid=110),
]


def test_total_viewers_by_minute(ask):
    assert rows(ask(history.total_viewers_by_minute, viewer_history=HISTORY_ROWS))[
        1:3
    ] == [
        (NOON, 100, 6, 0, 30, 136),
        (NEXT, 0, 6, 0, 0, 6),
    ]


def test_daily_stream_summary_and_weekly_profile(ask):
    daily_df = ask(history.daily_stream_summary, viewer_history=HISTORY_ROWS)
    assert rows(daily_df.filter("source = 'rtmp'")) == [
        (WEEK_BEFORE, "rtmp", "tv", "live", 1, 15, 15.0, 15, at("12:59", 7), None),
        (FRIDAY, "rtmp", "tv", "live", 4, 15, 4.0, 6, NOON, 0),
    ]
    assert rows(ask(history.weekly_profile, viewer_history=HISTORY_ROWS)) == [
        ("hls", 5, 12, 1, 100, 100, 100 / 60),
        ("rtmp", 5, 12, 2, 30, 15, 0.25),
        ("youtube", 5, 12, 1, 30, 30, 0.5),
    ]


def test_zero_filled_history(ask):
    required_series = [("youtube", "live"), ("hls", "tv"), ("icecast", "radio")]
    filled_df = ask(
        history.zero_filled_history,
        viewer_history=HISTORY_ROWS,
        required_series=required_series,
    )
    assert filled_df.count() == 2 * 1440 * 3
    assert rows(filled_df.filter("measured OR viewers <> 0")) == [
        (NOON, "hls", "tv", 100, True),
        (NOON, "youtube", "live", 30, True),
    ]


def test_top_streams(ask):
    history_rows = [
        (NOON, "rtmp", name, "live", 5 if name == "z" else 1) for name in "zZabcdefghij"
    ]
    assert rows(ask(history.top_streams, viewer_history=history_rows)) == [
        (FRIDAY, "rtmp", 1, "z", 5, 5 / 16),
        *(
            (FRIDAY, "rtmp", rank, name, 1, 1 / 16)
            for rank, name in enumerate("Zabcdefgh", 2)
        ),
    ]


def test_unique_reach_and_shared_addresses(ask):
    one_pm = at("13:00")
    loads = [
        load(one_pm - MICROSECOND, "home", 1),
        load(one_pm - MICROSECOND, "home", 2),
        load(one_pm, "home", 1),
        load(one_pm, "home", 3),
        load(one_pm, "cafe", 1, "radio"),
        load(one_pm, "cafe", 4),
        load(one_pm, None, 5),
    ]
    assert rows(ask(viewers.unique_reach, playlist_loads=loads)) == [
        ("all", None, None, 2, 4, 5),
        ("hour", None, NOON, 1, 2, 2),
        ("hour", None, one_pm, 2, 3, 4),
        ("stream", "radio", None, 1, 1, 1),
        ("stream", "tv", None, 2, 4, 4),
        ("stream_hour", "radio", one_pm, 1, 1, 1),
        ("stream_hour", "tv", NOON, 1, 2, 2),
        ("stream_hour", "tv", one_pm, 2, 3, 3),
    ]
    assert rows(ask(viewers.shared_addresses, playlist_loads=loads)) == [
        ("home", 3, 1, 2, at("12:59"), 2)
    ]


def test_identity_groups_handle_long_chains_and_high_degree_nodes(ask):
    chain_loads = [
        load(NOON, f"link-{n}", n + offset) for n in range(500) for offset in (0, 1)
    ]
    shared_ip_loads = [load(NOON, "proxy", uid) for uid in range(1000, 4000)]
    roaming_loads = [load(NOON, f"cell-{n}", 1000) for n in range(2000)]
    loads = [*chain_loads, *shared_ip_loads, *roaming_loads, load(NOON, "alone", -1)]
    groups_df = ask(viewers.viewer_identity_groups, playlist_loads=loads)
    assert rows(groups_df) == [
        (-1, -1, 1, 1),
        *((uid, 0, 501, 500) for uid in range(501)),
        *((uid, 1000, 3000, 2001) for uid in range(1000, 4000)),
    ]
    linked_df = ask(viewers.linked_minute_viewers, playlist_loads=loads)
    assert rows(linked_df) == [("tv", NOON, 3, 2502, 3502, 6001)]
