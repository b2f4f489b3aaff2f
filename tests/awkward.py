"""Generators for small input tables with boundary values, ties, skewed keys and invalid records.

All data is synthetic, including the IP addresses and the corrupted response bodies.
"""

from datetime import datetime, timedelta
from random import Random

from airtally.functions.clock import DAY, HOUR, MICROSECOND, MINUTE, SECOND
from airtally.queries.studio import DRY_RUN_AT, RUN_AT
from airtally.schemas import HLS_METHODS, METHODS, SOURCES
from tests.support import (
    at,
    make_icecast_document,
    make_rtmp_page,
    make_search_response,
    make_video_response,
)

# The last two names sort in opposite orders in UTF-8 and UTF-16.
STREAM_NAMES = [
    "tv-1080",
    "TV-1080",
    "tv-1080 ",
    "",
    "té",
    "té",
    "x" * 300,
    "Ａ",
    "\U0001f4fa",
]
IP_ADDRESSES = [
    "",
    "2001:db8::a",
    "2001:DB8::A",
    "192.0.2.1, " * 6,
    *(f"10.0.0.{n}" for n in range(20)),
]
VIDEO_IDS = ["v1", "V1", "v2", "v3"]
INVALID_RESPONSES = [
    (None, None),
    (200, None),
    (503, "{}"),
    (200, ""),
    (200, "<html/>"),
    (200, '{"items":['),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows of all eight input tables, keyed by table name."""
    rng = Random(seed)
    ticks = generate_edge_case_ticks(rng, 70)
    history = _generate_history(rng, ticks)
    return {
        "run_ticks": [(tick, rng.random() < 0.05) for tick in ticks],
        "playlist_loads": _generate_loads(rng, ticks),
        "status_polls": _generate_server_polls(rng, ticks)
        + generate_youtube_polls(rng, ticks),
        "viewer_history": history,
        "viewer_snapshot": _generate_snapshot(rng),
        "incoming_counts": _generate_incoming_counts(rng, history),
        "load_dump_lines": _generate_dump_lines(rng),
        "required_series": [
            ("hls", "tv-1080"),
            ("hls", ""),
            ("rtmp", "never"),
            ("youtube", "live"),
        ],
    }


def generate_edge_case_ticks(rng: Random, minutes: int) -> list[datetime]:
    """Generate ticks with gaps, including one of exactly the cache TTL, and some two to a minute."""
    skipped_minutes = {*range(9, 18), *range(45, 56)}
    regular_ticks = [
        RUN_AT + n * MINUTE for n in range(minutes) if n not in skipped_minutes
    ]
    extra_ticks = [
        tick + rng.choice([MICROSECOND, 30 * SECOND])
        for tick in rng.sample(regular_ticks, 4)
    ]
    return sorted({DRY_RUN_AT, *regular_ticks, *extra_ticks})


def generate_youtube_polls(
    rng: Random, ticks: list[datetime], fault_rate: float = 0.04
) -> list[tuple]:
    """Generate search and video lookup responses for nearly every tick, even when not needed."""
    polls = []
    for tick in ticks:
        for channel in rng.choice([[], ["a"], ["a"], ["a", "b"], ["a", "b"]]):
            search_body = make_search_response(
                *rng.choices(VIDEO_IDS, k=rng.randrange(6))
            )
            polls.append(
                (
                    tick,
                    "youtube_search",
                    channel,
                    *_generate_response(rng, search_body, fault_rate),
                )
            )
        for video_id in VIDEO_IDS:
            if rng.random() > fault_rate:
                viewer_counts = rng.choices(
                    [["12"], [7, "999"], ["0"], ["-3"], []], [20, 5, 1, 1, 1]
                )[0]
                video_body = make_video_response(*viewer_counts)
                polls.append(
                    (
                        tick,
                        "youtube_video",
                        video_id,
                        *_generate_response(rng, video_body, fault_rate),
                    )
                )
    return polls + rng.sample(polls, 5)


def _generate_response(rng: Random, body: str, fault_rate: float) -> tuple:
    return rng.choice(INVALID_RESPONSES) if rng.random() < fault_rate else (200, body)


def _add_jitter(rng: Random, ts: datetime) -> datetime:
    return ts + rng.choice([-1, 0, 0, 1]) * MICROSECOND


def _inject_nulls(rng: Random, values: tuple) -> tuple:
    return tuple(None if rng.random() < 0.02 else value for value in values)


def _generate_loads(rng: Random, ticks: list[datetime]) -> list[tuple]:
    base_times = [
        *ticks[::3],
        *ticks[1:8],
        RUN_AT - 12 * HOUR,
        at("23:29"),
        at("00:00", 15),
    ]
    delays = [timedelta(0), SECOND, MINUTE, 12 * HOUR, 13 * HOUR, -MINUTE, -3 * DAY]
    loads = []
    for _ in range(1500):
        ts = _add_jitter(
            rng, rng.choice(base_times) + rng.choice([-60, -30, -2, 0, 60]) * SECOND
        )
        uid = rng.choice(
            [0, rng.randrange(-3, 12), rng.choice([-(2**63), 2**63 - 1, 99])]
        )
        ip = rng.choice(IP_ADDRESSES) if uid in range(-3, 4) else f"172.16.0.{uid % 5}"
        load = _inject_nulls(
            rng, (ts, ip, uid, rng.choice([STREAM_NAMES[0], rng.choice(STREAM_NAMES)]))
        )
        for _ in range(rng.choice([1, 1, 1, 3])):
            delay = rng.choices(delays, [8, 8, 2, 1, 1, 1, 0.2])[0]
            loads.append((*load, _add_jitter(rng, ts + delay)))
    return loads


def _generate_server_polls(rng: Random, ticks: list[datetime]) -> list[tuple]:
    polls = [(ticks[0], "dash", "edge-0", 500, None)]
    for tick_index, tick in enumerate([*ticks, ticks[5] + 7 * SECOND]):
        fault_rate = 0.05 if tick_index > 3 else 0
        stream_names = [
            "q&a",
            " padded ",
            "TV-1080",
            *(["tv-1080"] if tick_index not in range(8, 33) else []),
        ]
        for edge in range(rng.choice([0, 3, 3, 3])):
            live_streams = [
                (rng.choice(stream_names), rng.choice([0, 1, 2, 2, " +9 "]))
                for _ in range(4)
            ]
            live_streams += [("incomplete", "n/a")] * (rng.random() < fault_rate)
            page = make_rtmp_page(
                relay=[("uplink", "?")],
                live=live_streams[: rng.randrange(6)],
                Live=live_streams,
            )
            polls.append(
                (
                    tick,
                    "rtmp",
                    f"edge-{edge}",
                    *_generate_response(rng, page, fault_rate / 2),
                )
            )
        for server in range(rng.choice([0, 2, 2, 2])):
            paths = rng.choices(
                ["a", "old/a", "b.ogg?x=%20", "dir/"], k=rng.randrange(5)
            )
            document = make_icecast_document(
                *((path, rng.randrange(-1, 5)) for path in paths)
            )
            polls.append(
                (
                    tick,
                    "icecast",
                    f"cast-{server}",
                    *_generate_response(rng, document, fault_rate),
                )
            )
    return polls + rng.sample(polls, 10)


def _generate_history(rng: Random, ticks: list[datetime]) -> list[tuple]:
    counts = {(tick, "rtmp", "q&a", "live"): 500 for tick in ticks[:3]}
    counts[RUN_AT, "youtube", "v1", "live"] = 500
    counts[RUN_AT - 30 * MINUTE, "rtmp", "tv-1080", "live"] = 4
    counts[RUN_AT - 5 * MINUTE, "rtmp", "TV-1080", "ip"] = 0
    start_times = [
        at("23:55", 4),
        at("23:55", 11),
        at("10:54"),
        at("22:50"),
        at("06:58", 9),
    ]
    for source in [*SOURCES, "", "dash/../x"]:
        for stream in rng.sample(STREAM_NAMES[1:], 3) + STREAM_NAMES[:1] * (
            source != "rtmp"
        ):
            for start in start_times:
                minute = start
                for _ in range(rng.randrange(14)):
                    minute += (
                        rng.choices([0, 1, 2, 29, 30], [1, 20, 1, 1, 1])[0] * MINUTE
                    )
                    ts = (
                        minute
                        if source == "hls"
                        else minute + rng.choice([0, 0, 59]) * SECOND
                    )
                    for method in HLS_METHODS if source == "hls" else ["live", "uid"]:
                        if rng.random() < 0.95:
                            counts[ts, source, stream, method] = rng.choice(
                                [0, 9, 20, 40, 40]
                            )
    counts.update(
        {(at("12:00", 10), "icecast", f"mount-{n}", "live"): n // 4 for n in range(16)}
    )
    return [(*key, viewers) for key, viewers in counts.items()]


def _generate_snapshot(rng: Random) -> list[tuple]:
    series = [
        ("youtube", video_id, method)
        for video_id in VIDEO_IDS
        for method in ("live", "ip")
    ]
    series += [
        ("hls", stream, method) for stream in STREAM_NAMES[:4] for method in HLS_METHODS
    ]
    series += [(source, "old", "live") for source in ("rtmp", "icecast", "", "dash")]
    ages = [MINUTE, 3 * MINUTE, 10 * MINUTE, 2 * HOUR, -2 * MINUTE]
    return [(*key, _add_jitter(rng, RUN_AT - rng.choice(ages)), 5) for key in series]


def _generate_incoming_counts(rng: Random, history: list[tuple]) -> list[tuple]:
    incoming = []
    for row_id in rng.sample(range(-100, 1000), 300):
        ts, source, stream, method, viewers = rng.choice(history[::40])
        if rng.random() < 0.3:
            ts = _add_jitter(rng, ts)
            method = rng.choice([*METHODS, "LIVE", " ip"])
        viewers = rng.choice([viewers, -32_769, -32_768, 32_767, 32_768, 2**40])
        incoming.append(
            (row_id, *_inject_nulls(rng, (ts, source, stream, method, viewers)))
        )
    return incoming


def _generate_dump_lines(rng: Random) -> list[tuple]:
    day = "2025-03-13"
    timestamps = [
        f"{day} 18:04:05.25-05",
        f"{day} 23:04:05.250000+00",
        f'"{day} 10:00:00+05:30"',
    ] * 3
    timestamps += [
        "2025-02-30 10:00:00+00",
        f"{day} 10:00:00",
        f"{day} 24:00:00+00",
        f" {timestamps[0]}",
        "",
    ]
    addresses = ["10.0.0.1"] * 5 + ['"10.0.0.1"', '"a, b"', '""', 'a"b']
    uids = ["7", "007", "-7"] * 3 + ["+7", " 7", "7.0", "٧", str(2**63), str(-(2**63))]
    streams = ["tv"] * 5 + ["tv ", '"cam ""b"",2"', '"open', '"a"b', "tv,extra", ""]
    lines = [
        ",".join(map(rng.choice, (timestamps, addresses, uids, streams)))
        for _ in range(400)
    ]
    lines += [None, "", " ", "ts,ip,uid,stream", '"ts",ip,uid,stream', ",,,"]
    return [
        (line_id, f"dump-{line_id % 3}.csv", line) for line_id, line in enumerate(lines)
    ]
