"""Tests for response body decoding and the viewer counting rules of each polled source.

The response bodies are synthetic, and many are intentionally malformed.
"""

import json
import re
from xml.etree import ElementTree

import pytest

from airtally.operators.icecast import icecast_mounts
from airtally.operators.readings import polled_readings
from airtally.operators.rtmp import rtmp_streams
from airtally.operators.youtube import youtube_search_videos, youtube_video_viewers
from airtally.plans.staging import create_local_df
from airtally.schemas import POLLS_SCHEMA
from airtally.sources.responses import decode
from tests.support import (
    at,
    make_icecast_document,
    rows,
    make_rtmp_page,
    make_search_response,
    make_video_response,
)

TICK = at("12:00:02")
STREAM_XML = "<stream><name>a</name><nclients>3</nclients></stream>"


def make_page_with_streams(streams_xml: str) -> str:
    return make_rtmp_page(live=[]).replace("<live>", f"<live>{streams_xml}")


def decoded(spark, kind, bodies):
    polls = [
        (TICK, kind, f"{index:03}", 200, body) for index, body in enumerate(bodies)
    ]
    return decode(create_local_df(spark, polls + polls, POLLS_SCHEMA))


def get_response_errors(spark, kind, bodies):
    return [
        error
        for _, error in rows(decoded(spark, kind, bodies).select("endpoint", "error"))
    ]


def parse_with_element_tree(body):
    """Return the expected ``rtmp_streams`` rows for one body, using ElementTree as a reference."""
    try:
        root = ElementTree.fromstring(body)
    except ElementTree.ParseError:
        root = ElementTree.Element("unreadable")
    if root.tag != "rtmp" or root.find("server") is None:
        return [(0, None, None, None, "bad_body")]

    def get_child_text(element, tag):
        return (element.findtext(tag) or "").strip() or None

    stream_rows = []
    for application in root.iterfind("server/application"):
        for stream in application.iterfind("live/stream"):
            raw_clients = get_child_text(stream, "nclients") or ""
            clients = (
                int(raw_clients)
                if re.fullmatch(r"[+-]?[0-9]{1,18}", raw_clients)
                else None
            )
            stream_rows.append(
                (
                    len(stream_rows) + 1,
                    get_child_text(application, "name"),
                    get_child_text(stream, "name"),
                    clients,
                    None,
                )
            )
    return stream_rows


def test_rtmp_parsing_matches_element_tree(spark):
    valid_page = make_page_with_streams(STREAM_XML)
    prolog = '<?xml version="1.0"?>\n<?xml-stylesheet href="a"?><!-- <rtmp> --><!DOCTYPE rtmp>'
    bodies = [
        f"{prolog}{valid_page}<!-- end -->\r\n",
        f"\n {valid_page}",
        f' <?xml version="1.0"?>{valid_page}',
        valid_page + "junk",
        valid_page + valid_page,
        valid_page[:-3],
        valid_page.replace("rtmp>", "html>"),
        valid_page.replace("<rtmp>", '<rtmp version="1">'),
        f"<html>{valid_page}</html>",
        "",
        "<rtmp/>",
        "<rtmp><uptime>1</uptime></rtmp>",
        "<rtmp><server/></rtmp>",
        valid_page.replace("<server>", "<server/><server><application/>"),
        valid_page.replace("<name>live</name>", ""),
        make_page_with_streams(""),
        make_page_with_streams(f"{STREAM_XML}</live><live>{STREAM_XML}"),
        make_page_with_streams(
            f"<stream/>text{STREAM_XML}<stream><name> </name><nclients/></stream>"
        ),
        make_page_with_streams(
            "<stream><name>\n q&amp;a &#233; </name><nclients> +007 </nclients></stream>"
        ),
        make_page_with_streams(
            "<stream><name><![CDATA[a<b]]></name><nclients unit='x'>-1</nclients></stream>"
        ),
        make_page_with_streams(
            "<stream><name>007</name><nclients>99999999999999999999</nclients></stream>"
        ),
        make_page_with_streams(
            "<stream><client><name>z</name><nclients>9</nclients></client></stream>"
        ),
        make_page_with_streams(
            f"<stream><meta>{STREAM_XML}</meta><name>null</name><nclients>2.0</nclients></stream>"
        ),
        make_page_with_streams("<stream><name>a&nbsp;</name></stream>"),
        make_page_with_streams("<stream><name>a & b</name></stream>"),
        make_page_with_streams(f"<a><b></a></b>{STREAM_XML}"),
        make_page_with_streams(STREAM_XML * 3000),
        make_page_with_streams(
            "<stream><Name>tv</Name><nClients>3</nClients></stream><STREAM/>"
        ),
        make_page_with_streams(
            "<stream><name><![CDATA[<Name>]]></name><NAME >b</NAME ><!-- <![CDATA[ --></stream>"
        ),
        valid_page.replace("server>", "Server>"),
        valid_page.replace("live>", "Live>"),
        make_page_with_streams("<stream><Name>a</name></stream>"),
    ]
    expected = [
        (f"{index:03}", *row)
        for index, body in enumerate(bodies)
        for row in parse_with_element_tree(body)
    ]
    assert (
        rows(rtmp_streams(decoded(spark, "rtmp", bodies)).drop("tick_ts")) == expected
    )


def test_status_is_validated_before_body(spark):
    raw_responses = [
        (None, make_page_with_streams(STREAM_XML)),
        (204, make_page_with_streams(STREAM_XML)),
        (200, None),
        (200, make_page_with_streams(STREAM_XML)),
    ]
    polls = [
        (TICK, "rtmp", str(index), *response)
        for index, response in enumerate(raw_responses)
    ]
    responses_df = decode(
        create_local_df(spark, [*polls, (TICK, "dash", "4", None, None)], POLLS_SCHEMA)
    )
    assert rows(responses_df.select("endpoint", "error")) == [
        ("0", "no_response"),
        ("1", "bad_status"),
        ("2", "bad_body"),
        ("3", None),
    ]


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (
            "rtmp",
            {
                make_rtmp_page(live=[("a", "n/a")]): "bad_field",
                make_rtmp_page(live=[("", 3)]): "bad_field",
                make_rtmp_page(relay=[("a", "?")], Live=[("", "?")]): None,
            },
        ),
        (
            "icecast",
            {
                '{"icestats":{}}': None,
                '{"icestats":{"source":[]}}': None,
                '{"icestats":null}': "bad_body",
                '{"icestats":[]}': "bad_body",
                '{"icestats":{"source":[]}': "bad_body",
                '{"error":"warming up"}': "bad_body",
                '{"icestats":{"source":{"listenurl":"a","listeners":1,"listeners":2}}}': None,
                '{"icestats":{"source":{"listenurl":"a","listeners":1,"listeners":"2"}}}': (
                    "bad_field"
                ),
                '{"icestats":{"source":[{"t":1,"t":2,"listenurl":"a","listeners":1}]}}': None,
                '{"icestats":{}}],"complete":true} junk': "bad_body",
                '{"icestats":{"source":""}}': "bad_field",
                '{"icestats":{"source":[[{"listenurl":"a","listeners":1}]]}}': "bad_field",
                '{"icestats":{"source":[{"listenurl":"a","listeners":1},5]}}': "bad_field",
                '{"icestats":{"source":[{"listenurl":"a","listeners":1,}]}}': "bad_body",
                '{"icestats":{"source":null}}': "bad_field",
                '{"icestats":{"source":"[]"}}': "bad_field",
                '{"icestats":{"source":[null]}}': "bad_field",
                '{"icestats":{"source":{"listenurl":5,"listeners":5}}}': "bad_field",
                make_icecast_document(("a", 1), ("b", "12")): "bad_field",
                make_icecast_document(("a", 5.0)): "bad_field",
                make_icecast_document(("a", True)): "bad_field",
                make_icecast_document(("a", 2**63)): "bad_field",
            },
        ),
        (
            "youtube_search",
            {
                make_search_response(): None,
                '{"items":{"id":{"videoId":"a"}}}': "bad_body",
                '{"items":null}': "bad_body",
                '{"items":[]}],"x":[': "bad_body",
                '{"items":[{"title":"a","title":"b","id":{"videoId":"a"}}]}': None,
                '{"items":[{"id":{"videoId":"a"}},null]}': "bad_field",
                '{"items":[{"id":"a"}]}': "bad_field",
                '{"items":[{"id":{"videoId":7}}]}': "bad_field",
            },
        ),
        (
            "youtube_video",
            {
                make_video_response("1", "1.2K"): None,
                make_video_response("1.2K"): "bad_field",
                make_video_response(" 1"): "bad_field",
                make_video_response(1.0): "bad_field",
                make_video_response(None): "bad_field",
                '{"items":[{}]}': "bad_field",
                '{"items":[null]}': "bad_field",
                make_video_response(1).replace("]", ',{"title":1,"title":2},5]'): None,
                json.dumps({"items": [make_video_response(1)[11:-2]]}): "bad_field",
                make_video_response(True): "bad_field",
                make_video_response([1]): "bad_field",
                make_video_response(2**63): "bad_field",
                '{"items":"[]"}': "bad_body",
            },
        ),
    ],
)
def test_body_errors_are_classified(spark, kind, cases):
    assert (
        dict(zip(cases, get_response_errors(spark, kind, cases), strict=True)) == cases
    )


def test_rtmp_excludes_publisher_per_edge_before_summing(spark):
    pages = [
        make_rtmp_page(live=[("tv-1080", 4), ("tv-720", 1)], relay=[("tv-1080", 9)]),
        make_rtmp_page(live=[("tv-1080", 2), ("tv-1080", 2)]),
        make_rtmp_page(live=[("tv-1080", 0), ("tv-360", 2), ("tv-360", -(2**63))]),
    ]
    counts_df = polled_readings(decoded(spark, "rtmp", pages)).counts
    assert rows(counts_df) == [
        (TICK, "rtmp", "tv-1080", "live", 5),
        (TICK, "rtmp", "tv-360", "live", 1),
    ]


def test_icecast_sums_last_mount_with_listeners_from_each_server(spark):
    documents = [
        make_icecast_document(
            ("radio", 7), ("backup/radio", 2), ("old/radio", 0), ("quiet", 0)
        ),
        make_icecast_document(("radio", 10)),
    ]
    counts_df = polled_readings(decoded(spark, "icecast", documents)).counts
    assert rows(counts_df, "stream", "viewers") == [("radio", 12)]


def test_mount_name_is_last_url_segment(spark):
    document = make_icecast_document(("A.ogg?x=%20", 1), ("folder/", 2))
    mounts_df = icecast_mounts(decoded(spark, "icecast", [document]))
    assert rows(mounts_df, "pos", "stream") == [(1, "A.ogg?x=%20"), (2, "")]


def test_search_deduplicates_videos_keeping_first_position(spark):
    videos_df = youtube_search_videos(
        decoded(spark, "youtube_search", [make_search_response("a", "a", "A")])
    )
    assert rows(videos_df, "pos", "video") == [(1, "a"), (3, "A")]


def test_video_lookup_uses_first_item_and_allows_missing_video(spark):
    bodies = [
        make_video_response("30", "999"),
        make_video_response(0),
        make_video_response(),
    ]
    lookups_df = youtube_video_viewers(decoded(spark, "youtube_video", bodies))
    assert rows(lookups_df.drop("tick_ts")) == [
        ("000", 30, None),
        ("001", 0, None),
        ("002", None, None),
    ]


def test_bad_response_fails_only_affected_source_and_tick(spark):
    next_tick = at("12:01:02")
    valid_page = make_rtmp_page(live=[("tv", 3)])
    polls = [
        (TICK, "rtmp", "edge-1", 200, valid_page),
        (TICK, "rtmp", "edge-2", 502, valid_page),
        (TICK, "icecast", "cast", 200, make_icecast_document(("radio", 4))),
        (next_tick, "rtmp", "edge-1", 200, valid_page),
    ]
    readings = polled_readings(decode(create_local_df(spark, polls, POLLS_SCHEMA)))
    assert rows(readings.counts, "ts", "source", "viewers") == [
        (TICK, "icecast", 4),
        (next_tick, "rtmp", 2),
    ]
    assert rows(readings.runs.filter("NOT ok")) == [
        (TICK, "rtmp", False, "edge-2", "bad_status")
    ]


def test_sum_overflow_fails_only_affected_tick(spark):
    next_tick = at("12:01:02")
    max_clients_page = make_rtmp_page(live=[("tv", 2**63 - 1)])
    polls = [
        (TICK, "rtmp", "a", 200, max_clients_page),
        (TICK, "rtmp", "b", 200, max_clients_page),
    ]
    polls.append((next_tick, "rtmp", "a", 200, max_clients_page))
    readings = polled_readings(decode(create_local_df(spark, polls, POLLS_SCHEMA)))
    assert rows(readings.counts, "ts", "viewers") == [(next_tick, 2**63 - 2)]
    assert rows(readings.runs.filter("NOT ok")) == [
        (TICK, "rtmp", False, "tv", "overflow")
    ]
