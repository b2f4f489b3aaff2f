"""Tests for the store state written by batch jobs, including failures, interruptions and reruns."""

from dataclasses import replace
from pathlib import Path

import pytest

from airtally.functions.clock import HOUR, MINUTE
from airtally.jobs import backfill, polled
from airtally.jobs.maintenance import adopt
from airtally.jobs.minute import STEPS, run_minute
from airtally.operators.readings import SourceFailure
from airtally.plans.staging import create_local_df
from airtally.schemas import HISTORY_SCHEMA, POLLS_SCHEMA
from airtally.settings import Settings
from airtally.sources.landed import LandedTables
from airtally.sources.store import Store
from tests.support import (
    at,
    make_icecast_document,
    rows,
    make_rtmp_page,
    make_search_response,
    make_video_response,
    write_landed,
)

SETTINGS = Settings(host="studio", watched_stream="tv")
FIRST, SECOND = at("12:02:30"), at("12:03:30")


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory) -> LandedTables:
    """Create landed tables covering two ticks at the start of a broadcast.

    At the first tick, the purge cutoff falls mid-minute and the only cached video drops to zero
    viewers. At the second, the empty cache triggers a search and Icecast fails.
    """
    loads = [
        (at("00:02:10"), 1),
        (at("00:02:30"), 2),
        (at("12:02:00"), 3),
        (at("12:02:10"), 4),
    ]
    landed_dir = write_landed(
        tmp_path_factory.mktemp("two_ticks"),
        playlist_loads=[(ts, "10.0.0.1", uid, "tv", ts) for ts, uid in loads],
        status_polls=[
            (FIRST, "rtmp", "edge", 200, make_rtmp_page(live=[("tv", 6), ("télé", 2)])),
            (FIRST, "icecast", "cast", 200, make_icecast_document(("radio", 7))),
            (FIRST, "youtube_search", "channel", 200, make_search_response("new")),
            (FIRST, "youtube_video", "old", 200, make_video_response("0")),
            (FIRST, "youtube_video", "new", 200, make_video_response("40")),
            (SECOND, "rtmp", "edge", 200, make_rtmp_page(live=[])),
            (SECOND, "icecast", "cast", None, None),
            (SECOND, "youtube_search", "channel", 200, make_search_response("new")),
            (SECOND, "youtube_video", "new", 200, make_video_response("50")),
        ],
        viewer_history=[(at("00:02"), "hls", "tv", "uid", 99)],
        viewer_snapshot=[
            ("youtube", "old", "live", FIRST - MINUTE, 3),
            ("icecast", "gone", "live", FIRST - HOUR, 1),
        ],
        run_ticks=[(FIRST, False), (SECOND, False)],
        required_series=[("icecast", "radio"), ("hls", "tv")],
    )
    return LandedTables(spark, landed_dir)


def populate_store(store: Store, landed: LandedTables) -> Store:
    return adopt(
        store, loads=landed.loads, history=landed.history, snapshot=landed.snapshot
    )


def run(store, landed, as_of, settings=SETTINGS, **options):
    return run_minute(store, landed.polls, landed.required, as_of, settings, **options)


def values(metrics_df) -> dict[str, int]:
    return {
        f"{source}/{stream}": viewers
        for source, stream, viewers in rows(metrics_df, "source", "stream", "viewers")
    }


def read_store_contents(store: Store) -> list[list[tuple]]:
    tables = (store.loads, store.history, store.snapshot, store.runs)
    return [*(rows(table.read()) for table in tables), rows(store.published())]


@pytest.fixture(scope="module")
def undisturbed(spark, landed, tmp_path_factory):
    store = populate_store(
        Store(spark, str(tmp_path_factory.mktemp("undisturbed"))), landed
    )
    return store, run(store, landed, FIRST)


@pytest.fixture(scope="module")
def two_runs(spark, landed, tmp_path_factory):
    store = populate_store(
        Store(spark, str(tmp_path_factory.mktemp("two_runs"))), landed
    )
    run(store, landed, FIRST)
    return store, run(store, landed, SECOND)


def test_run_counts_stores_purges_and_publishes(undisturbed):
    store, result = undisturbed
    expected = {"hls/tv": 2, "rtmp/tv": 5, "rtmp/télé": 1, "icecast/radio": 7}
    assert values(result.metrics) == {**expected, "youtube/live": 0}
    assert values(store.snapshot.read().filter("method IN ('uid', 'live')")) == expected
    hls_df = store.history.read_partition("hls").filter("method = 'uid'")
    assert rows(hls_df, "ts", "viewers") == [(at("00:02"), 2), (at("12:02"), 2)]
    assert rows(store.loads.read(), "uid") == [(2,), (3,), (4,)]
    assert rows(store.runs.read(), "ok") == [(True,)] * 4

    metric_files = Path(store.root, "metrics/tick=20250314T120230").glob("*.txt")
    lines = [
        line
        for path in metric_files
        for line in path.read_text(encoding="utf-8").splitlines()
    ]
    assert sorted(lines) == [line for (line,) in rows(result.metrics, "line")]


@pytest.mark.parametrize("last_step", STEPS)
def test_rerun_recovers_from_interruption_after_any_step(
    store, landed, undisturbed, last_step
):
    def interrupt_after_step(step):
        if step == last_step:
            raise InterruptedError(step)

    with pytest.raises(InterruptedError):
        run(
            populate_store(store, landed),
            landed,
            FIRST,
            after_step=interrupt_after_step,
        )
    run(Store(store.spark, store.root), landed, FIRST)
    assert read_store_contents(store) == read_store_contents(undisturbed[0])


def test_catch_up_matches_sequential_runs(store, landed, two_runs):
    backfill.catch_up(
        populate_store(store, landed),
        landed.polls,
        landed.ticks,
        landed.required,
        SETTINGS,
    )
    assert read_store_contents(store) == read_store_contents(two_runs[0])


def test_next_run_clears_snapshot_for_empty_sources_and_keeps_it_for_failed_sources(
    two_runs,
):
    store, result = two_runs
    assert values(result.metrics) == {
        "hls/tv": 0,
        "icecast/radio": 0,
        "youtube/live": 50,
    }
    assert values(store.snapshot.read()) == {"icecast/radio": 7, "youtube/new": 50}
    assert rows(store.runs.read().filter("NOT ok")) == [
        (SECOND, "icecast", False, "cast", "no_response")
    ]
    assert (at("00:02"), "hls", "tv", "uid", 2) in rows(store.history.read())


def test_dry_run_returns_same_metrics_without_modifying_files(
    store, landed, undisturbed
):
    def get_file_mtimes():
        return {path: path.stat().st_mtime_ns for path in Path(store.root).rglob("*")}

    populate_store(store, landed)
    mtimes_before = get_file_mtimes()
    assert rows(run(store, landed, FIRST, dry_run=True).metrics) == rows(
        undisturbed[1].metrics
    )
    assert get_file_mtimes() == mtimes_before


def test_run_respects_sources_method_force_and_host_options(store, landed):
    settings = Settings(sources=("hls", "youtube"), hls_method="ip")
    result = run(populate_store(store, landed), landed, FIRST, settings, force=True)
    assert values(result.metrics) == {
        "hls/tv": 1,
        "icecast/radio": 0,
        "youtube/live": 40,
    }
    assert store.published().count() == 0


def test_corrupt_load_log_fails_only_hls(store, landed):
    for path in Path(populate_store(store, landed).loads.path).rglob("*.parquet"):
        path.write_bytes(b"corrupted on purpose")
    result = run(store, landed, FIRST)
    assert rows(store.runs.read().filter("NOT ok"), "source") == [("hls",)]
    assert values(result.metrics).items() >= {"hls/tv": 0, "rtmp/tv": 5}.items()


def corrupt_partition(table, source):
    for path in Path(table.path, f"source_key={source}").rglob("*.parquet"):
        path.write_bytes(b"corrupted on purpose")


def block(table, source):
    Path(table.path, f"source_key={source}").write_bytes(
        b"a file where a folder should be"
    )


def failed(store):
    return rows(store.runs.read().filter("NOT ok"), "tick_ts", "source")


def test_corrupt_snapshot_and_write_failure_fail_only_affected_sources(store, landed):
    corrupt_partition(populate_store(store, landed).snapshot, "youtube")
    block(store.history, "icecast")
    result = run(store, landed, FIRST)
    assert failed(store) == [(FIRST, "icecast"), (FIRST, "youtube")]
    assert values(result.metrics) == {
        "hls/tv": 2,
        "icecast/radio": 0,
        "rtmp/tv": 5,
        "rtmp/télé": 1,
    }
    assert values(store.snapshot.read_partition("icecast")) == {"icecast/gone": 1}
    assert (
        store.history.read_partition("rtmp").count() == 2
        and store.published().count() == 4
    )


def test_youtube_succeeds_when_rtmp_history_is_corrupt(spark, store, landed):
    rtmp_history_df = create_local_df(
        spark, [(FIRST, "rtmp", "tv", "live", 1)], HISTORY_SCHEMA
    )
    populate_store(store, landed).history.append(rtmp_history_df)
    corrupt_partition(store.history, "rtmp")
    result = run(
        store, landed, FIRST, replace(SETTINGS, sources=("rtmp", "youtube")), force=True
    )
    assert failed(store) == [(FIRST, "rtmp")]
    assert values(result.metrics)["youtube/live"] == 40


def test_count_overflow_fails_only_affected_sources(spark, store, landed):
    max_long = 2**63 - 1
    overflow_polls = [
        (FIRST, "rtmp", "full-edge", 200, make_rtmp_page(live=[("tv", max_long)])),
        (FIRST, "youtube_search", "other-channel", 200, make_search_response("viral")),
        (FIRST, "youtube_video", "viral", 200, make_video_response(max_long)),
    ]
    polls_df = landed.polls.union(create_local_df(spark, overflow_polls, POLLS_SCHEMA))
    result = run_minute(
        populate_store(store, landed),
        polls_df,
        landed.required,
        FIRST,
        SETTINGS,
        force=True,
    )
    assert failed(store) == [(FIRST, "rtmp"), (FIRST, "youtube")]
    assert values(result.metrics) == {"hls/tv": 2, "icecast/radio": 7}
    assert values(store.snapshot.read_partition("youtube")) == {"youtube/old": 3}


def test_catch_up_skips_failed_source_and_retains_unprocessed_loads(store, landed):
    corrupt_partition(populate_store(store, landed).history, "hls")
    metrics_df = backfill.catch_up(
        store, landed.polls, landed.ticks, landed.required, SETTINGS
    )
    assert failed(store) == [(FIRST, "hls"), (SECOND, "hls"), (SECOND, "icecast")]
    assert (SECOND, "youtube", 50) in rows(metrics_df, "tick_ts", "source", "viewers")
    assert store.loads.read().count() == 4


def test_strict_catch_up_publishes_ticks_before_failure(store, landed):
    store = populate_store(store, landed)
    strict_settings = replace(SETTINGS, strict=True)
    with pytest.raises(SourceFailure, match="icecast failed at 2025-03-14T12:03:30"):
        backfill.catch_up(
            store, landed.polls, landed.ticks, landed.required, strict_settings
        )
    assert set(rows(store.published(), "tick")) == {("20250314T120230",)}
    assert (
        store.runs.read().count() == 7
        and store.history.read_partition("youtube").isEmpty()
    )


def test_strict_run_skips_remaining_sources_after_write_failure(store, landed):
    block(populate_store(store, landed).history, "rtmp")
    with pytest.raises(SourceFailure, match="rtmp failed"):
        run(store, landed, FIRST, replace(SETTINGS, strict=True))
    assert rows(store.runs.read(), "source", "ok") == [("hls", True), ("rtmp", False)]
    assert (
        store.history.read_partition("icecast").count()
        == store.published().count()
        == 0
    )


def test_failed_strict_run_stores_earlier_sources_without_publishing(store, landed):
    with pytest.raises(
        SourceFailure, match="icecast failed at 2025-03-14T12:03:30.* on cast"
    ):
        run(
            populate_store(store, landed),
            landed,
            SECOND,
            replace(SETTINGS, strict=True),
            force=True,
        )
    assert rows(store.runs.read(), "source", "ok") == [
        ("hls", True),
        ("icecast", False),
        ("rtmp", True),
    ]
    assert (
        store.history.read_partition("youtube").count()
        == store.published().count()
        == 0
    )


def test_fail_fast_collection_publishes_only_completed_ticks(store, landed):
    settings = replace(SETTINGS, sources=("rtmp", "icecast"))
    failure = polled.collect_fail_fast(
        store, landed.polls, landed.required, settings
    ).failure
    assert (failure.tick_ts, failure.source, failure.endpoint) == (
        SECOND,
        "icecast",
        "cast",
    )
    assert values(store.snapshot.read()) == {"icecast/radio": 7}
    assert rows(store.published(), "tick") == [("20250314T120230",)] * 4


def test_collection_is_idempotent(store, landed):
    populate_store(store, landed)
    states = []
    for _ in range(2):
        polled.collect_landed(
            store, landed.polls, replace(SETTINGS, sources=("rtmp", "icecast"))
        )
        polled.collect_youtube(store, landed.polls, landed.ticks, SETTINGS)
        states.append(read_store_contents(store))
    assert states[0] == states[1]
    assert values(store.snapshot.read()) == {"icecast/radio": 7, "youtube/new": 50}
    assert rows(store.history.read_partition("youtube")) == [
        (SECOND, "youtube", "new", "live", 50)
    ]


def test_backfill_is_idempotent_and_overwrites_published_metrics(store, landed):
    histories = []
    for host in ("first", "second"):
        settings = replace(SETTINGS, host=host)
        backfill.backfill_history(store, landed.loads, landed.polls, settings)
        metrics_df = backfill.backfill_metrics(
            store, landed.loads, landed.polls, landed.ticks, landed.required, settings
        )
        histories.append(rows(store.history.read()))
        assert rows(store.published(), "value") == rows(metrics_df, "line")
    assert histories[0] == histories[1]
    assert rows(store.runs.read().filter("NOT ok"), "tick_ts", "source") == [
        (SECOND, "icecast")
    ]
