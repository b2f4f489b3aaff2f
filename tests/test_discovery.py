"""Test YouTube video discovery on Spark against a sequential reference implementation."""

from random import Random

import pytest

from airtally.functions.clock import MINUTE
from airtally.operators.discovery import track_videos
from airtally.plans.staging import checkpointed, create_local_df
from airtally.schemas import FLAG, POLLS_SCHEMA, SNAPSHOT_SCHEMA, TICKS_SCHEMA, schema
from airtally.sources.responses import decode
from tests.awkward import generate_edge_case_ticks
from tests.support import at, rows, make_search_response, make_video_response

REFUSED = "refused"


def run_reference_discovery(ticks, searches, lookups, last_seen):
    """Process ticks sequentially and return the discovery log and viewer counts.

    Each response is missing, ``REFUSED``, a list of video IDs or a viewer count.
    """
    log, counts = [], []
    for tick, forced, onset in ticks:
        cache = {
            video for video, ts in last_seen.items() if tick - 10 * MINUTE < ts <= tick
        }
        reasons = {
            "schedule": tick.minute % 20 == 0,
            "forced": forced,
            "onset": onset and not cache,
        }
        reason = next(
            (name for name, triggered in reasons.items() if triggered), "none"
        )
        video_ids = cache if reason == "none" else searches.get(tick, REFUSED)
        responses = None
        if video_ids != REFUSED:
            responses = {
                video: lookups.get((tick, video), REFUSED) for video in video_ids
            }
        ok = responses is not None and REFUSED not in responses.values()
        if ok:
            last_seen = {
                video: tick for video, viewers in responses.items() if viewers > 0
            }
            counts += [(tick, video, responses[video]) for video in sorted(last_seen)]
        log.append(
            (
                tick,
                len(cache),
                reason,
                None if responses is None else len(responses),
                ok,
            )
        )
    return log, counts


def run_spark_discovery(spark, ticks, searches, lookups, last_seen):
    polls = [
        (
            tick,
            "youtube_search",
            "channel",
            403 if result == REFUSED else 200,
            make_search_response(*result),
        )
        for tick, result in searches.items()
    ] + [
        (
            tick,
            "youtube_video",
            video,
            403 if viewers == REFUSED else 200,
            make_video_response(viewers),
        )
        for (tick, video), viewers in lookups.items()
    ]
    snapshot = [("youtube", video, "live", ts, 1) for video, ts in last_seen.items()]
    result = track_videos(
        create_local_df(spark, ticks, schema(TICKS_SCHEMA, onset=FLAG)),
        checkpointed(decode(create_local_df(spark, polls, POLLS_SCHEMA))),
        create_local_df(spark, snapshot, SNAPSHOT_SCHEMA),
    )
    log = rows(result.log, "tick_ts", "cached", "search_reason", "listed", "ok")
    return log, rows(result.readings.counts, "ts", "stream", "viewers")


@pytest.mark.parametrize(
    ("seed", "trouble"), [(0, 0.01), (1, 0.05), (2, 0.1), (3, 0.3), (4, 0.7)]
)
def test_random_scenarios_match_reference(spark, seed, trouble):
    rng, videos = Random(seed), "abcde"
    times = generate_edge_case_ticks(rng, 200)
    ticks = [
        (time, rng.random() < 0.03, rng.choice([None, False, True])) for time in times
    ]
    searches = {
        time: (
            REFUSED
            if rng.random() < trouble
            else rng.choices(videos, k=rng.randrange(7))
        )
        for time in times
        if rng.random() > trouble / 2
    }
    lookups = {
        (time, video): rng.choices([9, 0, REFUSED], [1, 0.15, trouble / 2])[0]
        for time in times
        for video in videos
        if rng.random() > trouble / 2
    }
    last_seen = {video: times[0] - rng.randint(-3, 11) * MINUTE for video in videos}
    scenario = (ticks, searches, lookups, last_seen)
    assert run_spark_discovery(spark, *scenario) == run_reference_discovery(*scenario)


def test_multi_day_run_with_search_outage_matches_reference(spark):
    rng, videos = Random(0), "abcd"
    times = [at("00:00:02") + i * MINUTE for i in range(5000)]
    outage = set(times[1000:3200])
    searches = {
        time: REFUSED if time in outage else list(videos) for time in times[::10]
    }
    lookups = {
        (time, video): rng.choices([9, 0, REFUSED], [1, 0.002 * (video > "b"), 0.01])[0]
        for time in times
        for video in videos
    }
    scenario = (
        [(time, False, rng.random() < 0.1) for time in times],
        searches,
        lookups,
        {},
    )
    assert run_spark_discovery(spark, *scenario) == run_reference_discovery(*scenario)


def test_lookup_failures_cascade_through_stale_cache_entries(spark):
    videos = "abcdef"
    times = [at("12:00") + i * MINUTE for i in range(len(videos) + 2)]
    lookups = {(time, video): 9 for time in times for video in videos}
    for i, video in enumerate(videos, start=1):
        lookups[times[i], video] = REFUSED
        if i > 1:
            lookups[times[i - 1], video] = 0
    scenario = (
        [(time, False, None) for time in times],
        {times[0]: list(videos)},
        lookups,
        {},
    )
    log, counts = run_spark_discovery(spark, *scenario)
    assert (log, counts) == run_reference_discovery(*scenario)
    assert [ok for *_, ok in log] == [True, *[False] * len(videos), True]


@pytest.mark.parametrize(
    ("time", "forced", "onset", "cached", "reason"),
    [
        ("12:20", False, False, True, "schedule"),
        ("12:07", True, None, True, "forced"),
        ("12:07", False, True, False, "onset"),
        ("12:07", False, True, True, "none"),
        ("12:07", False, None, False, "none"),
    ],
)
def test_search_reason_for_single_tick(spark, time, forced, onset, cached, reason):
    tick = at(time)
    last_seen = {"old": tick - MINUTE} if cached else {}
    scenario = (
        [(tick, forced, onset)],
        {tick: ["new"]},
        {(tick, "old"): 1, (tick, "new"): 2},
        last_seen,
    )
    log, counts = run_spark_discovery(spark, *scenario)
    assert (log, counts) == run_reference_discovery(*scenario)
    assert log[0][2] == reason
