"""Schemas and parsers for the four kinds of response body.

Each parser converts a body to an array of ``(origin, stream, count)`` in document order. The array
is null if the body is not the expected document, and a field is null if it is missing or mistyped.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    flatten,
    from_json,
    from_xml,
    get_json_object,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    substring_index,
    transform,
    when,
)

from airtally.functions.parsing import (
    decimal_integer,
    json_integer,
    parse_json_object,
    json_string,
    eval_once,
)

RTMP_STATUS_SCHEMA = """
    rtmp ARRAY<STRUCT<
        server: ARRAY<STRUCT<
            application: ARRAY<STRUCT<
                name: STRING,
                live: ARRAY<STRUCT<
                    stream: ARRAY<STRUCT<name: STRING, nclients: STRING>>
                >>
            >>
        >>
    >>
"""
# Leaf fields use VARIANT where a concrete type would not distinguish quoted from unquoted values.
ICECAST_MOUNT_SCHEMA = "STRUCT<listenurl: VARIANT, listeners: VARIANT>"
SEARCH_ITEM_SCHEMA = "STRUCT<id: STRUCT<videoId: VARIANT>>"
VIDEO_ITEM_SCHEMA = "STRUCT<liveStreamingDetails: STRUCT<concurrentViewers: STRING>>"

# Content that XML allows around the root element: whitespace, comments and processing instructions.
_XML_MISC = r"(?:\s++|<!--.*?-->|<\?(?!xml\s).*?\?>)*+"
_XML_PROLOG = rf"\uFEFF?(?:<\?xml\s[^>]*>)?{_XML_MISC}(?:<!DOCTYPE[^>]*>{_XML_MISC})?"
_RTMP_ROOT_PATTERN = rf"(?s)\A{_XML_PROLOG}(<rtmp[\s>].*</rtmp\s*>){_XML_MISC}\z"
_RTMP_TAG_NAMES = "rtmp|server|application|live|stream|name|nclients"
# Matches a CDATA section or comment (left unchanged), or a known tag name in the wrong case.
_MISCASED_TAG_PATTERN = rf"(?s)<(?:(!\[CDATA\[.*?]]>|!--.*?-->)|(/?+)(?=[a-z]*+[A-Z])((?i:{_RTMP_TAG_NAMES}))(?=[\s/>]))"


def rtmp_entries(body: Column) -> Column:
    """Parse the application, name and client count of each stream on an RTMP status page.

    ``from_xml`` validates neither the root element's name nor trailing content, so the root is
    extracted and parsed as the only child of a wrapper element. Tag matching may also be
    case-insensitive, so tags like ``Name`` are renamed to keep them from matching the schema.
    """
    root_xml = regexp_replace(
        regexp_extract(body, _RTMP_ROOT_PATTERN, 1), _MISCASED_TAG_PATTERN, "<$1$2$3$3"
    )
    wrapped_xml = concat(lit("<page>"), root_xml, lit("</page>"))

    def parse_application(app: Column) -> Column:
        return transform(
            _flatten_children(app["live"], lambda live: live["stream"]),
            lambda stream: _build_entry(
                nullif(app["name"], lit("")),
                nullif(stream["name"], lit("")),
                decimal_integer(stream["nclients"]),
            ),
        )

    def parse_page(roots: Column) -> Column:
        servers = when(size(roots) == 1, roots[0]["server"])
        return _flatten_children(
            _flatten_children(servers, lambda server: server["application"]),
            parse_application,
        )

    return eval_once(from_xml(wrapped_xml, RTMP_STATUS_SCHEMA)["rtmp"], parse_page)


def icecast_entries(body: Column) -> Column:
    """Parse each Icecast mount into its listen URL, last URL segment and listener count."""

    def parse_icestats(source_type: str) -> Column:
        return parse_json_object(body, f"icestats: STRUCT<source: {source_type}>")[
            "icestats"
        ]

    def parse_mount(mount: Column) -> Column:
        url = json_string(mount["listenurl"])
        return _build_entry(
            url, substring_index(url, "/", -1), json_integer(mount["listeners"])
        )

    def extract_entries(raw_stats: Column) -> Column:
        mounts = (
            when(
                raw_stats["source"].startswith("["),
                parse_icestats(f"ARRAY<{ICECAST_MOUNT_SCHEMA}>")["source"],
            )
            .when(
                raw_stats["source"].isNotNull(),
                array(parse_icestats(ICECAST_MOUNT_SCHEMA)["source"]),
            )
            .when(parse_icestats("VARIANT")["source"].isNull(), array())
        )
        return when(
            raw_stats.isNotNull(),
            transform(_placeholder_if_malformed(mounts), parse_mount),
        )

    return eval_once(parse_icestats("STRING"), extract_entries)


def search_entries(body: Column) -> Column:
    """Parse the video ids from a channel search response, keeping duplicates."""

    def parse_item(item: Column) -> Column:
        return _build_entry(None, json_string(item["id"]["videoId"]), None)

    entries = transform(
        _placeholder_if_malformed(_items(body, SEARCH_ITEM_SCHEMA)), parse_item
    )
    return when(_items(body, "STRING").isNotNull(), entries)


def video_entries(body: Column, video: Column) -> Column:
    """Parse the concurrent viewer count from the first item, if any, in the response for ``video``."""
    # Items are read as strings, so a string containing JSON could be mistaken for an object.
    is_object = get_json_object(body, "$.items[0].liveStreamingDetails").isNotNull()

    def parse_item(item: Column) -> Column:
        viewers = from_json(item, VIDEO_ITEM_SCHEMA)["liveStreamingDetails"][
            "concurrentViewers"
        ]
        return _build_entry(
            None, video, when(is_object, eval_once(viewers, decimal_integer))
        )

    return transform(F.slice(_items(body, "STRING"), 1, 1), parse_item)


def _items(body: Column, item_type: str) -> Column:
    return parse_json_object(body, f"items: ARRAY<{item_type}>")["items"]


def _placeholder_if_malformed(elements: Column) -> Column:
    """Replace an array that parsed as null (schema mismatch) with an array of one null element."""
    return coalesce(elements, array(lit(None)))


def _build_entry(origin: Column | None, stream: Column, count: Column | None) -> Column:
    return struct(
        lit(origin).cast("string").alias("origin"),
        stream.alias("stream"),
        lit(count).cast("bigint").alias("count"),
    )


def _flatten_children(
    parents: Column, get_children: Callable[[Column], Column]
) -> Column:
    """Flatten the children of all ``parents`` into one array, skipping null child arrays."""
    return flatten(array_compact(transform(parents, get_children)))
