"""Test reports on small, hand-verifiable inputs that span internal bucket boundaries."""

import pytest

from airtally.analytics import endpoints, identity, reach, sessions, trends
from airtally.functions.clock import MINUTE
from airtally.plans import groups
from airtally.plans.staging import create_local_df
from airtally.schemas import HISTORY_SCHEMA, POLLS_SCHEMA
from airtally.sources.responses import decode
from tests.support import (
    at,
    make_icecast_document,
    create_loads_df,
    rows,
    count_shuffles,
)


def create_single_ip_loads(spark, *loads):
    """Create loads for one IP address from ``(time, uid)`` or ``(time, uid, stream)`` tuples."""
    return create_loads_df(
        spark, [(at(time), "a", uid, *(rest or ["tv"])) for time, uid, *rest in loads]
    )


def series(spark, **streams):
    """Create RTMP history with one value per minute starting at noon; None omits that minute."""
    history_rows = [
        (at("12:00:02") + minute * MINUTE, "rtmp", stream, "live", viewers)
        for stream, viewer_counts in streams.items()
        for minute, viewers in enumerate(viewer_counts)
        if viewers is not None
    ]
    return create_local_df(spark, history_rows, HISTORY_SCHEMA)


def test_session_continues_across_exact_one_minute_gap_and_ip_change(spark):
    loads = [("12:00", "a"), ("12:00", "a"), ("12:01", "b"), ("12:02:00.000001", "b")]
    loads_df = create_loads_df(spark, [(at(time), ip, 1, "tv") for time, ip in loads])
    assert rows(
        sessions.viewer_sessions(loads_df), "started_at", "loads", "addresses"
    ) == [
        (at("12:00"), 2, 2),
        (at("12:02:00.000001"), 1, 1),
    ]


@pytest.mark.parametrize(("third", "peak"), [("12:01:30", 3), ("12:01:30.000001", 2)])
def test_peak_concurrent_viewers_uses_sliding_window_across_calendar_minutes(
    spark, third, peak
):
    loads_df = create_single_ip_loads(
        spark, ("12:00:30", 1), ("12:01:10", 2), (third, 3)
    )
    peak_at = at(third if peak == 3 else "12:01:10")
    assert rows(sessions.peak_concurrent_viewers(loads_df)) == [
        ("tv", peak, peak_at, 2)
    ]


def test_stream_switches_span_minute_boundaries_but_not_session_gaps(spark):
    loads_df = create_single_ip_loads(
        spark,
        ("12:00:30", 1, "a"),
        ("12:01:30", 1, "c"),
        ("12:01:30", 1, "b"),
        ("12:02:30.000001", 1, "a"),
    )
    assert rows(sessions.stream_switches(loads_df)) == [
        ("a", "b", 1, 1, 1.0),
        ("b", "c", 1, 1, 1.0),
    ]


def test_turnover_and_retention_with_returning_viewer(spark):
    loads_df = create_single_ip_loads(
        spark, ("12:00", 1), ("12:01", 1), ("12:01", 2), ("12:03", 1)
    )
    assert [row[1:] for row in rows(reach.viewer_turnover(loads_df))] == [
        (at("12:00"), 1, 1, 0, 1, 1),
        (at("12:01"), 2, 1, 0, 1, 2),
        (at("12:02"), 0, 0, 2, 0, 2),
        (at("12:03"), 1, 1, 0, 0, 2),
        (at("12:04"), 0, 0, 1, 0, 2),
    ]
    assert rows(reach.retention_curve(loads_df), "minutes", "share") == [
        (1, 1.0),
        (2, 0.5),
        (3, 0.5),
    ]


def test_identity_groups_link_across_all_loads_but_minute_counts_link_per_minute(spark):
    loads = [("12:00", "a", 5), ("12:00", "b", 5), ("12:00", "b", 4), ("12:00", "c", 3)]
    loads += [("12:01", "c", 4), ("12:01", "d", 9)]
    loads_df = create_loads_df(
        spark, [(at(time), ip, uid, "tv") for time, ip, uid in loads]
    )
    assert rows(identity.viewer_identity_groups(loads_df)) == [
        (3, 3, 3, 3),
        (4, 3, 3, 3),
        (5, 3, 3, 3),
        (9, 9, 1, 1),
    ]
    linked_df = identity.linked_minute_viewers(loads_df)
    assert rows(linked_df.drop("stream")) == [
        (at("12:00"), 2, 3, 3, 4),
        (at("12:01"), 2, 2, 2, 2),
    ]


def test_heavy_hitter_threshold_is_inclusive(spark):
    loads_df = create_loads_df(
        spark, [(at("12:00"), f"10.0.0.{n}", n, "tv") for n in range(100)]
    )
    assert identity.heavy_hitter_addresses(loads_df).count() == 100


def test_outage_spans_hour_boundaries_and_missing_ticks(spark):
    statuses = {"09:59": None, "10:30": 502, "12:00": 502, "12:01": 200, "12:02": 503}
    polls = [
        (at(t), "icecast", "cast", status, make_icecast_document())
        for t, status in statuses.items()
    ]
    outages_df = endpoints.endpoint_outages(
        decode(create_local_df(spark, polls, POLLS_SCHEMA))
    )
    assert rows(outages_df.drop("kind", "endpoint")) == [
        (at("09:59"), at("12:00"), 3, "no_response", at("12:01")),
        (at("12:02"), at("12:02"), 1, "bad_status", None),
    ]


def test_drop_alert_requires_full_five_minute_baseline_and_drop_below_half(spark):
    history_df = series(
        spark,
        halved=[20] * 5 + [10],
        dropped=[20] * 5 + [9],
        ended=[20] * 5,
        small=[19] * 5 + [1],
        patchy=[90, 90, None, 90, 90, 1],
    )
    alerts_df = trends.viewer_drop_alerts(history_df)
    assert rows(alerts_df, "stream", "minute_ts", "viewers", "vanished") == [
        ("dropped", at("12:05"), 9, False),
        ("ended", at("12:05"), 0, True),
    ]


def test_thirty_minute_gap_starts_new_broadcast(spark):
    history_df = series(spark, tv=[4, *[None] * 28, 7, 7, *[None] * 29, 2])
    spans_df = trends.broadcast_spans(history_df)
    assert rows(spans_df, "started_at", "readings", "peak_at", "viewer_minutes") == [
        (at("12:00:02"), 3, at("12:29:02"), 18),
        (at("13:00:02"), 1, at("13:00:02"), 2),
    ]


def test_summary_partition_count_scales_with_history_size(spark, monkeypatch):
    monkeypatch.setattr(groups, "ROWS_PER_TASK", 10)
    for num_streams in (20, 60):
        history_rows = [
            (at("12:00"), "rtmp", f"tv-{n}", "live", n) for n in range(num_streams)
        ]
        history_df = create_local_df(spark, history_rows, HISTORY_SCHEMA)
        assert (
            trends.minute_values(history_df).rdd.getNumPartitions() == num_streams // 10
        )
    summary_df = trends.daily_stream_summary(history_df)
    assert rows(summary_df, "viewer_minutes") == [(n,) for n in range(60)]
    assert count_shuffles(summary_df) == 2
