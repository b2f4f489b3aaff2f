"""Count the viewers of live broadcasts and keep their history."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airtally import schemas
from airtally.jobs import backfill, imports, maintenance
from airtally.jobs.minute import run_minute
from airtally.operators.readings import SourceFailure
from airtally.plans.staging import collect_timestamp, own_scratch
from airtally.queries.catalog import all_queries
from airtally.session import LARGE_STATE_CONF, build_session
from airtally.settings import DEFAULT_SETTINGS, Settings
from airtally.sources.dumps import read_dump_files
from airtally.sources.landed import LandedTables
from airtally.sources.store import Store
from airtally.streaming import ingest, minutes, sessions, starts, ticked
from airtally.streaming.arrivals import read_parquet_stream

log = logging.getLogger("airtally")

# Maps each streaming job name to its function and the schemas of its input folders, in order.
STREAMS = {
    "ingest": (ingest.ingest_loads, [schemas.LOADS_SCHEMA]),
    "minutes": (minutes.count_minutes, [schemas.LOADS_SCHEMA]),
    "corrections": (minutes.correct_history, [schemas.LOADS_SCHEMA]),
    "sessions": (sessions.track_sessions, [schemas.LOADS_SCHEMA]),
    "current": (
        ticked.keep_current_viewers,
        [schemas.LOADS_SCHEMA, schemas.TICKS_SCHEMA],
    ),
    "live": (ticked.keep_live_counts, [schemas.POLLS_SCHEMA, schemas.TICKS_SCHEMA]),
    "starts": (starts.announce_starts, [schemas.HISTORY_SCHEMA]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.WARNING if args.quiet else logging.INFO)
    spark = build_session(
        conf=LARGE_STATE_CONF if getattr(args, "large_state", False) else None
    )
    try:
        with own_scratch(spark):
            args.command(spark, args)
    except SourceFailure as failure:
        log.error("%s", failure)
        return 1
    return 0


def _bootstrap(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start a store from a landed log, history and snapshot."""
    landed = LandedTables(spark, args.landed)
    store = Store(spark, args.store)
    maintenance.adopt(
        store, loads=landed.loads, history=landed.history, snapshot=landed.snapshot
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the per-minute job for one tick."""
    landed = LandedTables(spark, args.landed)
    store = Store(spark, args.store)
    as_of = args.as_of or collect_timestamp(landed.ticks, F.max("tick_ts"))
    if as_of is None:
        raise SystemExit("no tick has landed; give --as-of")
    if args.arriving and not args.dry_run:
        loads_stream = read_parquet_stream(spark, args.arriving, schemas.LOADS_SCHEMA)
        ingest.ingest_loads(loads_stream, store).trigger(
            availableNow=True
        ).start().awaitTermination()
    forced_tick = landed.ticks.filter(col("forced") & (col("tick_ts") == as_of))
    options = {
        "force": args.force or not forced_tick.isEmpty(),
        "dry_run": args.dry_run,
    }
    polls = landed.polls_around(as_of)
    result = run_minute(
        store, polls, landed.required, as_of, _build_settings(args), **options
    )
    for failed_run in result.readings.runs.filter("NOT ok").collect():
        log.error(
            "%s failed on %s: %s",
            failed_run.source,
            failed_run.endpoint,
            failed_run.error,
        )
    if args.dry_run:
        result.metrics.orderBy("source", "stream").show(args.show, truncate=False)


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Do the work of all per-minute runs from a given time on."""
    landed = LandedTables(spark, args.landed)
    store = Store(spark, args.store)
    is_missed = col("tick_ts") >= args.since
    polls = landed.polls.filter(is_missed)
    ticks = landed.ticks.filter(is_missed)
    backfill.catch_up(store, polls, ticks, landed.required, _build_settings(args))


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the history from all landed data; with --host, also publish every tick again."""
    landed = LandedTables(spark, args.landed)
    store = Store(spark, args.store)
    settings = _build_settings(args)
    loads, polls = landed.loads, landed.polls
    backfill.backfill_history(store, loads, polls, settings)
    if settings.host:
        backfill.backfill_metrics(
            store, loads, polls, landed.ticks, landed.required, settings
        )


def _ingest_dumps(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV dumps of the playlist log."""
    outcomes = imports.ingest_dumps(
        Store(spark, args.store), read_dump_files(spark, args.files)
    )
    outcomes.groupBy("outcome").count().show()


def _import_counts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the counts of other installations into the history."""
    imports.import_counts(
        Store(spark, args.store), LandedTables(spark, args.landed).incoming_counts
    )


def _run_maintenance(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fold the stored log into the reach sketches, and optionally compact the history."""
    store = Store(spark, args.store)
    maintenance.update_reach_sketches(store, store.loads.read())
    if args.day or args.all_days:
        maintenance.compact_history(store, args.day)


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the landed responses to the store's archive, and scrub the expired addresses."""
    store = Store(spark, args.store)
    store.polls.insert_new(LandedTables(spark, args.landed).polls)
    maintenance.scrub_responses(
        store, args.as_of or datetime.now(UTC), since=args.since
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on folders in which Parquet files arrive."""
    job, input_schemas = STREAMS[args.job]
    if len(args.folders) != len(input_schemas):
        raise SystemExit(f"{args.job} reads {len(input_schemas)} folder(s)")
    streams = (
        read_parquet_stream(spark, *spec)
        for spec in zip(args.folders, input_schemas, strict=True)
    )
    trigger = (
        {"availableNow": True}
        if args.once
        else {"processingTime": f"{args.every} seconds"}
    )
    writer = job(*streams, Store(spark, args.store), _build_settings(args))
    writer.trigger(**trigger).start().awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query and show its first rows or write all of them as Parquet."""
    result = all_queries()[args.name](spark, args.landed)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(
        sources=tuple(args.sources),
        hls_method=args.hls_method,
        host=args.host,
        watched_stream=args.watched_stream,
        strict=getattr(args, "strict", False),
    )


def _parse_utc_time(text: str) -> datetime:
    value = datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    store_opts, landed_opts, settings_opts, show_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    store_opts.add_argument(
        "--store", required=True, help="folder of the tables that jobs maintain"
    )
    landed_opts.add_argument(
        "--landed", required=True, help="folder of the landed input tables"
    )
    settings_opts.add_argument(
        "--sources",
        nargs="+",
        choices=schemas.SOURCES,
        default=DEFAULT_SETTINGS.sources,
    )
    settings_opts.add_argument(
        "--hls-method", choices=schemas.HLS_METHODS, default=DEFAULT_SETTINGS.hls_method
    )
    settings_opts.add_argument(
        "--host", help="monitored host; without it no metric lines are written"
    )
    settings_opts.add_argument(
        "--watched-stream", help="RTMP stream whose start prompts a video search"
    )
    show_opts.add_argument(
        "--show", type=int, default=50, help="number of rows to print"
    )

    parser = argparse.ArgumentParser(prog="airtally", description=__doc__)
    parser.add_argument("--quiet", action="store_true", help="log only failures")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(name, parents=parents, help=command.__doc__)
        subparser.set_defaults(command=command)
        return subparser.add_argument

    add_command("adopt", _bootstrap, store_opts, landed_opts)

    add_arg = add_command(
        "run", _run, store_opts, landed_opts, settings_opts, show_opts
    )
    add_arg(
        "--as-of",
        type=_parse_utc_time,
        help="time of the tick; the newest landed tick by default",
    )
    add_arg(
        "--arriving", help="first take in the loads that have arrived in this folder"
    )
    add_arg(
        "--force",
        action="store_true",
        help="search for videos even if no search is due",
    )
    add_arg("--dry-run", action="store_true", help="show the metrics and write nothing")
    add_arg(
        "--strict",
        action="store_true",
        help="end with status 1 at the first failing source",
    )

    add_arg = add_command("catch-up", _catch_up, store_opts, landed_opts, settings_opts)
    add_arg(
        "--since",
        type=_parse_utc_time,
        required=True,
        help="time of the first tick that was missed",
    )

    add_command("backfill", _backfill, store_opts, landed_opts, settings_opts)
    add_command("import-counts", _import_counts, store_opts, landed_opts)

    add_arg = add_command("ingest-dumps", _ingest_dumps, store_opts)
    add_arg("files", help="file, folder or pattern of the dumps")

    add_arg = add_command("tidy", _run_maintenance, store_opts)
    add_arg("--day", type=date.fromisoformat, help="compact this finished UTC day")
    add_arg(
        "--all-days",
        action="store_true",
        help="compact every day; no run may be writing",
    )

    add_arg = add_command("archive", _archive, store_opts, landed_opts)
    add_arg(
        "--as-of", type=_parse_utc_time, help="when the retention ends; now by default"
    )
    add_arg(
        "--since", type=_parse_utc_time, help="leave the hours before this time unread"
    )

    add_arg = add_command("stream", _stream, store_opts, settings_opts)
    add_arg("job", choices=STREAMS)
    add_arg(
        "folders",
        nargs="+",
        help="where the job's rows arrive, then where its ticks do",
    )
    add_arg("--every", type=int, default=15, help="seconds between batches")
    add_arg("--once", action="store_true", help="stop when what has arrived is used up")
    add_arg(
        "--large-state", action="store_true", help="keep the job's state in RocksDB"
    )

    add_arg = add_command("query", _query, landed_opts, show_opts)
    add_arg(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    add_arg("--output", help="a folder that does not exist yet")
    return parser
