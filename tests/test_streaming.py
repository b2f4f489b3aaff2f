"""Tests for the streaming jobs, with a restart before each micro-batch and batch retries."""

import re
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import DataStreamWriter

from airtally.functions.clock import DAY, HOUR, MICROSECOND
from airtally.jobs.maintenance import purge_loads
from airtally.plans.staging import run_concurrently, create_local_df
from airtally.queries import streams, streams_sql
from airtally.schemas import HISTORY_SCHEMA, LOADS_SCHEMA, POLLS_SCHEMA, TICKS_SCHEMA
from airtally.streaming import minutes
from airtally.streaming.arrivals import read_parquet_stream
from airtally.streaming.ingest import ingest_loads
from airtally.streaming.minutes import (
    correct_history,
    count_minutes,
    read_running_counts,
    settled_counts,
)
from airtally.streaming.replay import ReplaySource, replay
from airtally.streaming.sessions import sessions_table, track_sessions
from airtally.streaming.starts import announce_starts, broadcast_starts_table
from airtally.streaming.ticked import (
    keep_current_viewers,
    keep_live_counts,
    tick_snapshots,
)
from tests.support import (
    assert_same_rows,
    at,
    rows,
    run_sql,
    make_search_response,
    count_shuffles,
    make_video_response,
    write_parquet,
)


class StreamingJobRunner:
    """Writes input files for a streaming job and runs it until all of them are processed."""

    def __init__(self, job, store, *schemas):
        self.job = job
        self.store = store
        self.landings = 0
        self.inputs = {
            Path(store.root).parent / str(n): schema for n, schema in enumerate(schemas)
        }

    def land(self, *batches):
        """Write one list of rows per input, run the job and return its last progress report."""
        self.landings += 1
        for (input_dir, schema), batch in zip(
            self.inputs.items(), batches, strict=True
        ):
            write_parquet(input_dir / f"{self.landings}.parquet", batch, schema)
        return self._run()

    def land_twice(self, *batches):
        """Like ``land``, but crash the job after it writes the batch so the batch is retried."""
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="made-up crash"
        ):
            patch.setattr(
                DataStreamWriter,
                "foreachBatch",
                _inject_crash(DataStreamWriter.foreachBatch),
            )
            self.land(*batches)
        return self._run()

    def _run(self):
        spark = self.store.spark
        input_streams = (
            read_parquet_stream(spark, str(input_dir), schema)
            for input_dir, schema in self.inputs.items()
        )
        query = self.job(*input_streams, self.store).trigger(availableNow=True).start()
        query.awaitTermination()
        return query.lastProgress


def _inject_crash(foreach_batch):
    def process_then_crash(handler, batch_df, batch_id):
        handler(batch_df, batch_id)
        raise RuntimeError("made-up crash")

    return lambda writer, handler: foreach_batch(
        writer, partial(process_then_crash, handler)
    )


def load(time, uid=1, landed=None):
    return (at(time), "10.0.0.1", uid, "tv", landed or at(time))


def files(table):
    return set(Path(table.path).rglob("*.parquet"))


def collect_uid_counts(counts_df):
    return rows(counts_df.filter("method = 'uid'"), "ts", "viewers")


def test_ingest_keeps_first_arrivals_and_quarantines_invalid_rows(store):
    runner = StreamingJobRunner(ingest_loads, store, LOADS_SCHEMA)
    at_lateness_limit = load("00:00", landed=at("12:00"))
    too_late = load("00:00", uid=2, landed=at("12:00") + MICROSECOND)
    runner.land_twice(
        [load("11:00", landed=at("11:01")), load("11:00"), load("11:00", uid=None)]
    )
    runner.land_twice(
        [load("11:00", landed=at("12:00")), at_lateness_limit, too_late, too_late]
    )

    assert rows(store.loads.read()) == [at_lateness_limit, load("11:00")]
    assert rows(store.rejected_loads.read(), "reason") == [
        ("has_null",),
        *[("too_late",)] * 2,
    ]
    purge_loads(store, at("11:30"))
    assert rows(store.rejected_loads.read(), "reason") == [("too_late",), ("too_late",)]


def test_late_load_corrects_provisional_counts_in_history(spark, store):
    unrelated_row = (at("01:00"), "rtmp", "tv", "live", 7)
    store.history.append(
        create_local_df(
            spark,
            [(at("01:00"), "hls", "tv", "uid", 99), unrelated_row],
            HISTORY_SCHEMA,
        )
    )
    runner = StreamingJobRunner(correct_history, store, LOADS_SCHEMA)
    runner.land_twice([load("01:00:05")])
    assert collect_uid_counts(store.history.read()) == [(at("01:00"), 1)]

    runner.land([load("13:00:59")])
    runner.land_twice([load("01:00:59", uid, landed=at("13:00:59")) for uid in (1, 2)])
    assert collect_uid_counts(store.history.read()) == [
        (at("01:00"), 2),
        (at("13:00"), 1),
    ]
    assert unrelated_row in rows(store.history.read())


def test_ips_are_evicted_from_state_once_minute_is_final(store):
    runner = StreamingJobRunner(count_minutes, store, LOADS_SCHEMA)
    before = runner.land([load("01:00", uid) for uid in range(10)])
    after = runner.land([load("14:00")])
    assert [
        progress.stateOperators[0].numRowsTotal for progress in (before, after)
    ] == [21, 3]


def test_future_timestamp_does_not_make_other_loads_late(store):
    runner = StreamingJobRunner(count_minutes, store, LOADS_SCHEMA)
    future_load = (at("01:00") + 30 * DAY, "10.0.0.1", 1, "tv")
    runner.land([(*future_load, at("01:00")), load("01:00")])
    runner.land([load("20:00")])
    runner.land([(*future_load, at("21:00"))])
    assert [count for _, count in collect_uid_counts(read_running_counts(store))] == [
        1,
        1,
        1,
    ]


def test_restart_with_earlier_batch_timestamp_leaves_counts_unchanged(
    store, monkeypatch
):
    runner = StreamingJobRunner(count_minutes, store, LOADS_SCHEMA)
    runner.land([load("01:00:05")])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(
            DataStreamWriter,
            "foreachBatch",
            _inject_crash(DataStreamWriter.foreachBatch),
        )
        runner.land([load("01:00:15")])

    # A retried batch reads its timestamp from the offset log, so backdate it there.
    offsets_dir = Path(store.stream_checkpoint("minute_gains"), "offsets")
    backdated_log, num_edits = re.subn(
        r'(?<="batchTimestampMs":)\d+', "1000", (offsets_dir / "1").read_text()
    )
    (offsets_dir / "1").write_text(backdated_log)
    (offsets_dir / ".1.crc").unlink()
    runner.land([load("01:00:25")])
    assert num_edits == 1 and rows(read_running_counts(store), "viewers") == [(1,)] * 3


def test_batch_writes_only_deltas_and_compaction_does_not_double_count(
    store, monkeypatch
):
    monkeypatch.setattr(minutes, "RING_BATCHES", 3)
    runner = StreamingJobRunner(correct_history, store, LOADS_SCHEMA)
    runner.land([load("01:00"), load("05:00")])
    runner.land_twice([load("05:00", uid=2)])
    settled_files = files(settled_counts(store))
    runner.land([load("05:00", uid=3)])
    assert len(settled_files) == 2 and files(settled_counts(store)) == settled_files

    runner.land([load("05:00", uid=3)])
    runner.land_twice([load("05:00", uid=4)])
    assert [
        path.parent.name for path in settled_files & files(settled_counts(store))
    ] == ["utc_hour=1"]
    expected = [(at("01:00"), 1), (at("05:00"), 4)]
    assert (
        collect_uid_counts(read_running_counts(store))
        == collect_uid_counts(store.history.read())
        == expected
    )


def test_late_load_merges_sessions_and_expired_loads_are_evicted(store):
    def collect_sessions():
        return rows(sessions_table(store).read(), "started_at", "ended_at", "loads")

    runner = StreamingJobRunner(track_sessions, store, LOADS_SCHEMA)
    runner.land([load("01:00"), load("01:02")])
    assert len(collect_sessions()) == 2

    runner.land_twice(
        [load("01:01", landed=at("02:00")), load("01:02", landed=at("02:00"))]
    )
    assert collect_sessions() == [(at("01:00"), at("01:02"), 3)]

    runner.land_twice([load("20:00")])
    assert collect_sessions() == [
        (at("01:00"), at("01:02"), 3),
        (at("20:00"), at("20:00"), 1),
    ]
    assert rows(store.session_loads.read(), "ts") == [(at("20:00"),)]


def test_single_row_batch_rewrites_only_affected_session_partitions(store):
    runner = StreamingJobRunner(track_sessions, store, LOADS_SCHEMA)
    runner.land([load("01:59:30"), load("03:10"), load("04:10", uid=2)])
    files_before = files(sessions_table(store))
    runner.land_twice([load("02:00:30", landed=at("04:11"))])
    files_after = files(sessions_table(store))
    assert [path.parent.name for path in files_before - files_after] == ["utc_hour=1"]
    assert [path.parent.name for path in files_after - files_before] == ["utc_hour=2"]
    assert rows(sessions_table(store).read())[0] == (
        "tv",
        1,
        at("01:59:30"),
        at("02:00:30"),
        2,
    )


def test_purge_removes_ips_from_all_tables_after_traffic_stops(store):
    for job, schemas in [
        (ingest_loads, []),
        (track_sessions, []),
        (keep_current_viewers, [TICKS_SCHEMA]),
    ]:
        runner = StreamingJobRunner(job, store, LOADS_SCHEMA, *schemas)
        runner.land([load("01:00"), load("01:00", uid=None)], *([] for _ in schemas))

    def find_tables_with_ips():
        tables_by_path = {
            path: pq.ParquetFile(path).read()
            for path in Path(store.root).rglob("*.parquet")
        }
        paths_with_ips = (
            path
            for path, table in tables_by_path.items()
            if "10.0.0.1" in str(table.to_pydict())
        )
        return {path.relative_to(store.root).parts[0] for path in paths_with_ips}

    assert len(find_tables_with_ips()) == 4
    purge_loads(store, at("01:00") + MICROSECOND)
    assert find_tables_with_ips() == set()


def test_snapshot_updates_on_each_tick_and_clears_without_traffic(store):
    runner = StreamingJobRunner(keep_current_viewers, store, LOADS_SCHEMA, TICKS_SCHEMA)
    runner.land([load("11:59:00")], [])
    not_yet_landed = load("11:59:50", uid=3, landed=at("12:00:10"))
    runner.land_twice([load("11:59:40", uid=2), not_yet_landed], [(at("12:00"), False)])
    assert collect_uid_counts(store.snapshot.read()) == [(at("12:00"), 2)]

    runner.land([], [(at("12:00:45"), False)])
    assert collect_uid_counts(store.snapshot.read()) == [(at("12:00:45"), 1)]

    runner.land([], [(at("12:02"), False)])
    assert store.snapshot.read().count() == 0
    assert tick_snapshots(store).read().count() == 6

    runner.land([], [(at("12:01"), False), (at("12:02"), False)])
    assert [row[1:] for row in rows(store.runs.read(), "tick_ts", "ok", "error")] == [
        (True, None),
        (True, None),
        (None, "skipped"),
        (True, None),
    ]


def test_video_cache_survives_restarts_and_responses_are_buffered_until_tick(store):
    def make_video_poll(time, video_id, viewers):
        return (at(time), "youtube_video", video_id, 200, make_video_response(viewers))

    runner = StreamingJobRunner(keep_live_counts, store, POLLS_SCHEMA, TICKS_SCHEMA)
    search_poll = (
        at("12:00"),
        "youtube_search",
        "channel",
        200,
        make_search_response("a", "b"),
    )
    early_polls = [make_video_poll("12:01", "a", 6), make_video_poll("12:01", "b", 9)]
    first_tick_polls = [
        search_poll,
        make_video_poll("12:00", "a", 5),
        make_video_poll("12:00", "b", 0),
    ]
    runner.land_twice(first_tick_polls + early_polls, [(at("12:00"), False)])
    runner.land([], [(at("12:01"), False), (at("12:02"), False)])

    assert rows(store.history.read(), "stream", "viewers") == [("a", 5), ("a", 6)]
    assert rows(store.snapshot.read(), "stream", "ts") == [("a", at("12:01"))]
    youtube_runs, rtmp_runs = (
        store.runs.read_partition(source) for source in ("youtube", "rtmp")
    )
    assert [ok for _, ok in rows(youtube_runs, "tick_ts", "ok")] == [True, True, False]
    assert rows(rtmp_runs, "ok", "error") == [(None, "not_polled")] * 3


def test_broadcast_start_is_emitted_in_same_batch(store):
    def make_history_row(ts, method="live"):
        return (ts, "rtmp", "tv", method, 1)

    runner = StreamingJobRunner(announce_starts, store, HISTORY_SCHEMA)
    runner.land_twice([make_history_row(at("12:00"))])
    assert rows(broadcast_starts_table(store).read()) == [("tv", at("12:00"), None)]

    within_gap_ts = at("12:30") - MICROSECOND
    runner.land_twice(
        [
            make_history_row(at("12:00"), "ip"),
            make_history_row(within_gap_ts),
            make_history_row(within_gap_ts + HOUR / 2),
        ]
    )
    assert rows(broadcast_starts_table(store).read())[1:] == [
        ("tv", within_gap_ts + HOUR / 2, within_gap_ts)
    ]


@pytest.mark.parametrize(
    "name", [name for name in vars(streams) if name.startswith("stream_")]
)
def test_result_is_independent_of_batch_boundaries(spark, awkward_dir, name):
    expected = run_sql(awkward_dir, getattr(streams_sql, name.upper()))
    tasks = (
        partial(getattr(streams, name), spark, awkward_dir, num_batches)
        for num_batches in (1, 6)
    )
    for result in run_concurrently(spark, *tasks):
        assert_same_rows(result, expected)


def test_replay_uses_rocksdb_state_store_and_leaves_session_conf_unchanged(
    spark, store
):
    loads = [load("01:00"), load("02:00"), load("01:00", 2, at("03:00")), load("04:00")]
    source = ReplaySource(create_local_df(spark, loads, LOADS_SCHEMA), "landed_at")
    replay(partial(correct_history, store=store), source, batches=2)

    assert [count for _, count in collect_uid_counts(store.history.read())] == [2, 1, 1]
    offsets_dir = Path(store.stream_checkpoint("minute_gains"), "offsets")
    assert "RocksDBStateStoreProvider" in max(offsets_dir.glob("[0-9]*")).read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_replay_bounds_state_store_memory_and_unloads_on_commit(spark, store):
    conf_keys = ("rocksdb.boundedMemoryUsage", "unloadOnCommit")
    conf_values = []

    def capture_conf(batch_df, batch_id):
        conf = batch_df.sparkSession.conf
        conf_values.extend(
            conf.get(f"spark.sql.streaming.stateStore.{key}", None) for key in conf_keys
        )

    def job(loads_df):
        writer = loads_df.writeStream.option(
            "checkpointLocation", store.stream_checkpoint("notes")
        )
        return writer.foreachBatch(capture_conf)

    replay(
        job,
        ReplaySource(
            create_local_df(spark, [load("01:00")], LOADS_SCHEMA), "landed_at"
        ),
        batches=1,
    )
    assert conf_values == ["true", "true"]


def test_sessions_deduplicate_incoming_loads_in_one_shuffle(store, written):
    runner = StreamingJobRunner(track_sessions, store, LOADS_SCHEMA)
    runner.land([load("01:00"), load("01:00"), load("01:00:30")])
    assert rows(sessions_table(store).read(), "loads") == [(2,)]
    assert count_shuffles(written[store.session_loads.path]) == 1


def test_ingest_deduplicates_incoming_loads_in_one_shuffle(store, written):
    runner = StreamingJobRunner(ingest_loads, store, LOADS_SCHEMA)
    runner.land([load("01:00")])
    runner.land([load("01:00", landed=at("02:00")), load("02:00"), load("02:00")])
    assert rows(store.loads.read()) == [load("01:00"), load("02:00")]
    assert count_shuffles(written[store.loads.path]) == 1
