"""End-to-end CLI tests, from an empty store to published metrics."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from airtally.cli import main
from airtally.queries import counts_sql, runs_sql
from airtally.queries.studio import RUN_AT
from airtally.schemas import LOADS_SCHEMA
from tests.support import (
    assert_same_rows,
    at,
    rows,
    make_rtmp_page,
    run_sql,
    write_landed,
    write_parquet,
)

STUDIO_ARGS = ["--host", "studio", "--watched-stream", "tv-1080"]


def test_adopt_run_and_tidy_commands(store, samples, capsys):
    landed_dir = samples / "sf0.001"
    path_args = ["--store", store.root, "--landed", str(landed_dir)]
    run_args = [
        "run",
        *path_args,
        *STUDIO_ARGS,
        "--as-of",
        RUN_AT.replace(tzinfo=None).isoformat(),
    ]

    assert main(["adopt", *path_args]) == main([*run_args, "--dry-run"]) == 0
    assert "trapper.streams.viewers[youtube,live]" in capsys.readouterr().out
    assert store.published().count() == 0

    assert main(run_args) == 0
    assert rows(store.published(), "value") == rows(
        run_sql(landed_dir, runs_sql.MINUTE_RUN), "line"
    )

    assert main(["tidy", "--store", store.root, "--day", "2025-03-14"]) == 0
    assert store.reach.read().count() > 0
    partition_dir = Path(store.history.path, "source_key=rtmp/utc_day=2025-03-14")
    assert len(list(partition_dir.glob("*.parquet"))) == 1


@pytest.mark.parametrize(("flags", "status"), [([], 0), (["--strict"], 1)])
def test_failed_poll_exits_nonzero_only_in_strict_mode(
    store, tmp_path, caplog, flags, status
):
    landed_dir = write_landed(
        tmp_path / "landed",
        run_ticks=[(at("12:00"), False), (at("12:01"), False)],
        status_polls=[(at("12:01"), "rtmp", "edge", 502, None)],
    )
    path_args = ["--store", store.root, "--landed", landed_dir]
    assert main(["run", *path_args, "--sources", "rtmp", *flags]) == status
    assert "on edge: bad_status" in caplog.text


def test_backfill_and_import(store, samples):
    path_args = ["--store", store.root, "--landed", str(samples / "sf0.001")]
    assert (
        main(["backfill", *path_args, *STUDIO_ARGS])
        == main(["import-counts", *path_args])
        == 0
    )
    expected = run_sql(samples / "sf0.001", runs_sql.PUBLISH_METRIC_LINES)
    assert rows(store.published(), "value") == rows(expected, "line")
    assert store.rejected_counts.read().count() > 0


def test_catch_up_starts_at_given_tick(store, tmp_path):
    ticks = [at("12:00"), at("12:01"), at("12:02")]
    landed_dir = write_landed(
        tmp_path / "landed",
        run_ticks=[(tick, False) for tick in ticks],
        status_polls=[
            (tick, "rtmp", "edge", 200, make_rtmp_page(live=[("tv", 3)]))
            for tick in ticks
        ],
    )
    path_args = ["--store", store.root, "--landed", landed_dir]
    assert (
        main(
            [
                "catch-up",
                *path_args,
                "--sources",
                "rtmp",
                "--since",
                ticks[1].isoformat(),
            ]
        )
        == 0
    )
    assert rows(store.history.read(), "ts") == [(ticks[1],), (ticks[2],)]


def test_stream_once_ingests_and_deduplicates_available_loads(store, tmp_path):
    load = (at("12:00"), "10.0.0.1", 1, "tv", at("12:00"))
    input_dir = tmp_path / "inbox"
    write_parquet(input_dir / "1.parquet", [load, load], LOADS_SCHEMA)
    assert (
        main(["stream", "ingest", str(input_dir), "--store", store.root, "--once"]) == 0
    )
    assert rows(store.loads.read()) == [load]


def test_run_ingests_arriving_loads_first(store, tmp_path):
    write_parquet(
        tmp_path / "inbox/1.parquet",
        [(at("12:00"), "a", 1, "tv", at("12:00"))],
        LOADS_SCHEMA,
    )
    landed_dir = write_landed(tmp_path / "landed", run_ticks=[(at("12:00:30"), False)])
    path_args = [
        "--store",
        store.root,
        "--landed",
        landed_dir,
        "--arriving",
        str(tmp_path / "inbox"),
    ]
    assert main(["run", *path_args, "--sources", "hls"]) == 0
    assert rows(store.snapshot.read(), "viewers") == [(1,)] * 3


def test_archive_rerun_keeps_addresses_redacted(store, tmp_path):
    response = (at("01:00"), "rtmp", "edge", 200)
    landed_dir = write_landed(
        tmp_path / "landed", status_polls=[(*response, "<address>a</address>")]
    )
    for _ in range(2):
        assert main(["archive", "--store", store.root, "--landed", landed_dir]) == 0
        assert rows(store.polls.read()) == [(*response, "<address></address>")]


def test_query_writes_result_as_parquet(spark, samples, tmp_path):
    landed_dir = samples / "sf0.001"
    output_dir = tmp_path / "result"
    assert (
        main(
            [
                "query",
                "minute_viewers",
                "--landed",
                str(landed_dir),
                "--output",
                str(output_dir),
            ]
        )
        == 0
    )
    assert_same_rows(
        pq.read_table(output_dir), run_sql(landed_dir, counts_sql.MINUTE_VIEWERS)
    )
