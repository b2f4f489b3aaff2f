"""Tests for table writes, partition isolation and the maintenance jobs."""

import gzip
from collections import defaultdict
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, when

from airtally.functions.clock import HOUR
from airtally.jobs import imports, maintenance
from airtally.plans.staging import run_concurrently, create_local_df, session_settings
from airtally.schemas import HISTORY_SCHEMA, LOADS_SCHEMA, POLLS_SCHEMA
from airtally.sources.dumps import REJECTED_OUTCOMES, read_dump_files
from airtally.sources.landed import LandedTables
from airtally.sources.store import LandedStore, Store
from airtally.sources.table import Table
from tests.support import at, create_loads_df, rows, count_shuffles, write_parquet

HLS = (at("12:00"), "hls", "tv", "uid", 1)
RTMP = (at("12:00"), "rtmp", "tv", "live", 2)
YESTERDAY_ROW = (at("12:00", 13), "hls", "tv", "uid", 3)


def files(table) -> set[Path]:
    return set(Path(table.path).rglob("*.parquet"))


def counts(spark, *values):
    return create_local_df(spark, values, HISTORY_SCHEMA)


def test_unwritten_table_reads_as_empty_with_schema(store):
    assert store.history.read().dtypes == [
        (f.name, f.dataType.simpleString()) for f in HISTORY_SCHEMA
    ]
    assert store.history.read_partition("hls").count() == 0
    assert store.mark("anything") is None


def test_upsert_rewrites_only_affected_partitions(spark, store):
    store.history.append(counts(spark, HLS, RTMP, YESTERDAY_ROW))
    files_before = files(store.history)
    store.history.upsert(counts(spark, (*HLS[:-1], 9)))
    assert rows(store.history.read()) == [YESTERDAY_ROW, (*HLS[:-1], 9), RTMP]
    assert len(files_before & files(store.history)) == 2


def test_read_lists_only_affected_partitions(spark, store):
    store.history.append(counts(spark, HLS, RTMP, YESTERDAY_ROW))
    tomorrow_row = (at("12:00", 15), *HLS[1:])
    pruned_df = store.history.read(
        within=store.history.touched_by(counts(spark, HLS, tomorrow_row))
    )
    assert len(pruned_df.inputFiles()) == 1
    assert rows(pruned_df) == [HLS]


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_insert_new_keeps_existing_row(spark, store, broadcast_keys):
    store.history.insert_new(counts(spark, HLS))
    store.history.insert_new(counts(spark, (*HLS[:-1], 9), RTMP), broadcast_keys)
    assert rows(store.history.read()) == [HLS, RTMP]


def test_failed_write_leaves_table_unchanged(spark, store):
    store.history.append(counts(spark, HLS, RTMP))
    failing_expr = when(
        col("source") == "rtmp", raise_error("made-up fault")
    ).otherwise(8)
    with pytest.raises(Exception, match="made-up fault"):
        store.history.overwrite(
            store.history.read().withColumn("viewers", failing_expr + 1)
        )
    assert rows(store.history.read()) == [HLS, RTMP]


def test_append_does_not_commit_orphaned_files_from_killed_append(spark, store):
    task_dir = Path(store.history.path, "_temporary/0/task_1_0000_m_000000")
    write_parquet(
        task_dir / "source_key=hls/utc_day=2025-03-14/left.parquet",
        [HLS],
        HISTORY_SCHEMA,
    )
    store.history.insert_new(counts(spark, HLS))
    assert rows(store.history.read()) == [HLS]


def test_concurrent_appends_from_two_sources_lose_no_rows(spark, store):
    def append(source, minute, stream_ids):
        values = (
            (at(f"12:0{minute}", 1 + n % 28), source, str(n), "live", 1)
            for n in stream_ids
        )
        Store(spark, store.root).history.insert_new(counts(spark, *values))

    for minute in range(4):
        run_concurrently(
            spark,
            partial(append, "rtmp", minute, range(300)),
            lambda minute=minute: [append("icecast", minute, [n]) for n in range(3)],
        )
    assert rows(store.history.read().groupBy("source").count()) == [
        ("icecast", 12),
        ("rtmp", 1200),
    ]
    assert not list(Path(store.history.path).glob("_append*"))


def test_insert_new_compares_only_incoming_timestamps(spark, store):
    existing_rows = [
        (at(f"{hour}:30", day), "a", 1, "tv")
        for day in range(1, 21)
        for hour in (10, 11)
    ]
    store.loads.append(create_loads_df(spark, existing_rows))
    new_row = (at("10:31", 1), "a", 1, "tv")
    store.loads.insert_new(create_loads_df(spark, [*existing_rows, new_row]))
    assert rows(store.loads.read().drop("landed_at")) == sorted(
        [*existing_rows, new_row]
    )


def test_clearing_partition_is_idempotent(spark, store):
    store.snapshot.append(counts(spark, HLS))
    for _ in range(2):
        store.snapshot.clear("hls")
        assert store.snapshot.read().count() == 0


def test_compaction_merges_files_for_given_day(spark, store):
    minute_rows = [(at(f"12:0{minute}"), *RTMP[1:]) for minute in range(3)]
    for row in [YESTERDAY_ROW, *minute_rows]:
        store.history.append(counts(spark, row))
    maintenance.compact_history(store, date(2025, 3, 14))
    assert len(files(store.history)) == 2
    assert rows(store.history.read()) == [YESTERDAY_ROW, *minute_rows]


def test_compaction_sorts_rows_skips_compacted_days_and_recovers_from_crash(
    spark, store, monkeypatch
):
    minute_rows = [(at(f"12:0{minute}"), *RTMP[1:]) for minute in range(5)]
    for row in [*reversed(minute_rows), YESTERDAY_ROW]:
        store.history.append(counts(spark, row))
    already_compacted = {
        path for path in files(store.history) if "2025-03-13" in str(path)
    }

    def interrupt_overwrite(table, *_):
        table.clear("rtmp", date(2025, 3, 14))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "overwrite_compactly", interrupt_overwrite)
        maintenance.compact_history(store)
    for minute in range(5, 9):
        minute_rows.append((at(f"12:0{minute}"), *RTMP[1:]))
        store.history.append(counts(spark, minute_rows[-1]))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        maintenance.compact_history(store, rows_per_file=4)

    all_files = set(Path(store.root).rglob("*.parquet"))
    merged = [
        pq.ParquetFile(path).read() for path in sorted(all_files - already_compacted)
    ]
    assert rows(store.history.read()) == [YESTERDAY_ROW, *minute_rows]
    assert [ts for file in merged for ts in file["ts"].to_pylist()] == [
        row[0] for row in minute_rows
    ]
    assert len(merged) == 3 and already_compacted < all_files
    maintenance.compact_history(store, rows_per_file=4)
    assert files(store.history) == all_files


def test_scrub_redacts_expired_ips_and_rewrites_only_affected_files(spark, store):
    # The addresses are synthetic, and some pages are deliberately truncated.
    page = "<address>::1\n</address><ADDRESS>x</ADDRESS><address><address>y</address><address>z"
    scrubbed_page = (
        "<address></address><ADDRESS>x</ADDRESS><address></address><address>"
    )
    cutoff = at("01:00:02")
    expired = (at("01:00:01.999999"), "rtmp", "edge", 500)
    unchanged = [
        (at("00:30"), "RTMP", "edge", 200, page),
        (at("00:30"), "rtmp", "edge", None, None),
        (cutoff, "rtmp", "edge", 200, page),
    ]
    maintenance.adopt(
        store,
        polls=create_local_df(
            spark, [*unchanged, *[(*expired, page)] * 2], POLLS_SCHEMA
        ),
    )
    listings = [files(store.polls)]
    for _ in range(2):
        maintenance.scrub_responses(store, cutoff + 12 * HOUR)
        listings.append(files(store.polls))
    assert rows(store.polls.read()) == [
        *unchanged[:2],
        *[(*expired, scrubbed_page)] * 2,
        unchanged[2],
    ]
    assert (
        len(listings[0] - listings[1]) == len(listings[1] - listings[0]) == 1
        and listings[1] == listings[2]
    )


def test_polls_around_reads_one_partition_of_hourly_archive(spark, tmp_path):
    for hour in (11, 12):
        path = (
            tmp_path
            / f"status_polls.parquet/utc_day=2025-03-14/utc_hour={hour}/part.parquet"
        )
        write_parquet(
            path, [(at(f"{hour}:30"), "rtmp", "edge", None, None)], POLLS_SCHEMA
        )
    landed = LandedTables(spark, str(tmp_path))
    assert rows(landed.polls_around(at("12:30"))) == rows(landed.polls)[1:]


def test_purge_removes_expired_ips_from_all_files(spark, store):
    cutoff = at("10:57:02")
    expired = [
        (ts, "expired", 1, "tv") for ts in (at("08:00"), at("10:57:01.999999"), None)
    ]
    retained = [
        (cutoff, "kept", None, "tv"),
        (cutoff, "kept", None, "tv"),
        (at("11:00"), "kept", 1, None),
    ]
    maintenance.adopt(store, loads=create_loads_df(spark, expired + retained))
    for _ in range(2):
        maintenance.purge_loads(store, cutoff)
        assert rows(store.loads.read().drop("landed_at")) == retained
    ips_on_disk = {
        ip
        for path in files(store.loads)
        for ip in pq.ParquetFile(path).read()["ip"].to_pylist()
    }
    assert ips_on_disk == {"kept"}
    assert not list(Path(store.loads.path).rglob("utc_hour=8"))


def test_adopt_fails_if_table_exists(spark, store):
    maintenance.adopt(store, history=counts(spark, HLS))
    with pytest.raises(FileExistsError):
        maintenance.adopt(store, history=counts(spark, HLS))


def test_landed_store_is_read_only(spark, awkward_dir):
    landed_store = LandedStore(LandedTables(spark, awkward_dir))
    with pytest.raises(PermissionError):
        landed_store.history.upsert(counts(spark, HLS))
    with pytest.raises(PermissionError):
        landed_store.snapshot.clear("hls")


@pytest.mark.parametrize("merge_small_files", ["true", "false"])
def test_export_assigns_sequence_numbers_in_time_order(
    spark, store, awkward_dir, merge_small_files
):
    history_df = LandedTables(spark, awkward_dir).history
    tied_rows = [(at("12:00", 2), "rtmp", f"s{i}", "live", 1) for i in range(3000)]
    history_df = history_df.unionByName(
        counts(spark, *tied_rows, (at("11:00", 2), *RTMP[1:]))
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merge_small_files)
    try:
        exported = maintenance.export_history(store, history_df).toArrow()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    assert rows(exported, *HISTORY_SCHEMA.names) == rows(history_df)
    ts_by_partition = defaultdict(list)
    for source, day, seq, ts in rows(exported, "source", "utc_day", "seq", "ts"):
        ts_by_partition[source, day].append(ts)
        assert (day, seq) == (ts.date(), len(ts_by_partition[source, day]))
    assert all(
        timestamps == sorted(timestamps) for timestamps in ts_by_partition.values()
    )
    assert len({path.parent for path in files(store.history)}) == len(ts_by_partition)


def test_ingest_dumps_is_idempotent(spark, store, awkward_dir):
    for _ in range(2):
        outcomes_df = imports.ingest_dumps(
            store, LandedTables(spark, awkward_dir).dump_lines
        )
        loaded_df = outcomes_df.filter("outcome = 'loaded'").select(
            "ts", "ip", "uid", "stream"
        )
        rejected_df = outcomes_df.filter(col("outcome").isin(*REJECTED_OUTCOMES))
        assert rows(store.loads.read().drop("landed_at")) == rows(loaded_df)
        assert rows(store.rejected_lines.read(), "line_id", "reason") == rows(
            rejected_df, "line_id", "outcome"
        )


def test_ingest_dumps_supports_compressed_files(spark, store, tmp_path):
    csv_text = "ts,ip,uid,stream\n2025-03-14 07:00:00-05,10.0.0.1,7,tv\n"
    (tmp_path / "a.csv").write_text(csv_text)
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(f"{csv_text}cut off\n".encode()))
    outcomes_df = imports.ingest_dumps(
        store, read_dump_files(spark, f"{tmp_path}/*.csv*")
    )
    actual = [outcome for (outcome,) in rows(outcomes_df, "outcome")]
    assert actual == ["duplicate", "header", "header", "loaded", "malformed"]
    assert rows(store.rejected_lines.read(), "file_name", "raw_line") == [
        ("b.csv.gz", "cut off")
    ]


def test_import_counts_is_idempotent(spark, store, awkward_dir):
    landed = LandedTables(spark, awkward_dir)
    maintenance.adopt(store, history=landed.history)
    states = []
    for _ in range(2):
        imports.import_counts(store, landed.incoming_counts)
        states.append((rows(store.history.read()), rows(store.rejected_counts.read())))
    assert states[0] == states[1]
    assert {row[-1] for row in states[0][1]} == {"has_null", "bad_source", "bad_method"}


@pytest.mark.parametrize("broadcast_keys", [0, 2, 100])
def test_insert_once_drops_duplicates_and_existing_keys_in_one_shuffle(
    spark, store, written, broadcast_keys
):
    def make_load(time, uid, landed):
        return (at(time), "10.0.0.1", uid, "tv", at(landed))

    existing_rows = [
        make_load("01:00", 1, "01:01"),
        make_load("02:00", 1, "02:01"),
        make_load("03:00", 1, "05:00"),
    ]
    new_rows = [make_load("01:00", 2, "04:00"), make_load("03:00:01", 1, "04:00")]
    duplicates = [
        make_load("01:00", 1, "04:00"),
        make_load("03:00", 1, "04:00"),
        make_load("03:00:01", 1, "04:01"),
    ]
    store.loads.append(create_local_df(spark, existing_rows, LOADS_SCHEMA))
    store.loads.insert_once(
        create_local_df(spark, [*duplicates, *new_rows], LOADS_SCHEMA), broadcast_keys
    )
    assert rows(store.loads.read()) == sorted([*existing_rows, *new_rows])
    assert count_shuffles(written[store.loads.path]) == 1


def test_adopt_writes_many_hourly_load_partitions_without_shuffle(
    spark, store, written
):
    loads_df = create_loads_df(
        spark, [(at("00:00") + n % 40 * HOUR, "a", n, "tv") for n in range(80)]
    )
    maintenance.adopt(store, loads=loads_df.coalesce(1))
    assert rows(store.loads.read()) == rows(loads_df)
    assert (
        len(files(store.loads)) == 40 and count_shuffles(written[store.loads.path]) == 0
    )
