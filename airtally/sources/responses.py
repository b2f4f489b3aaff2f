"""Decode landed status responses into one compact row per response."""

from collections.abc import Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
)

from airtally.schemas import KIND_TO_SOURCE, KINDS, POLL_KEY
from airtally.settings import DEFAULT_SETTINGS
from airtally.sources import payloads

NO_RESPONSE = "no_response"
BAD_STATUS = "bad_status"
BAD_BODY = "bad_body"
BAD_FIELD = "bad_field"


def decode(
    polls_df: DataFrame,
    kinds: Sequence[str] = KINDS,
    rtmp_app: str = DEFAULT_SETTINGS.rtmp_app,
) -> DataFrame:
    """Parse and deduplicate the responses of the given ``kinds``.

    Returns ``tick_ts, kind, endpoint, status_code, entries, source, error``. ``error`` is null for
    a valid response; incomplete RTMP streams are errors only within ``rtmp_app``. Bodies are parsed
    before the shuffle, so only their entries are shuffled. Downstream DataFrames reuse that
    exchange, so a plan that references the result twice still parses each body once.
    """
    kind = col("kind")
    source = coalesce(*(when(kind == name, KIND_TO_SOURCE[name]) for name in kinds))
    return (
        polls_df.filter(
            kind.isin(*kinds) & isnotnull("tick_ts") & isnotnull("endpoint")
        )
        .select(
            *POLL_KEY,
            "status_code",
            coalesce(*map(_parse_entries, kinds)).alias("entries")
        )
        .dropDuplicates(POLL_KEY)
        .withColumns({"source": source, "error": _classify_error(rtmp_app)})
    )


def flatten(responses_df: DataFrame, kind: str) -> DataFrame:
    """Explode the responses of ``kind`` into one row per entry, with a 1-based ``pos``.

    An invalid response is kept as a single row with ``pos`` 0 and its error.
    """
    is_valid = col("error").isNull()
    entries = when(is_valid, col("entries")).otherwise(array(lit(None)))
    return (
        responses_df.filter(col("kind") == kind)
        .select(
            "tick_ts", "endpoint", "error", posexplode(entries).alias("index", "entry")
        )
        .select(
            "tick_ts",
            "endpoint",
            when(is_valid, col("index") + 1).otherwise(0).alias("pos"),
            "entry.*",
            "error",
        )
    )


@cache
def _parse_entries(kind: str) -> Column:
    """Parse the entries of a response of ``kind``, skipping other kinds and non-200 responses."""
    parsers = {
        "rtmp": payloads.rtmp_entries,
        "icecast": payloads.icecast_entries,
        "youtube_search": payloads.search_entries,
        "youtube_video": partial(payloads.video_entries, video=col("endpoint")),
    }
    should_parse = (col("kind") == kind) & (col("status_code") == 200)
    return when(should_parse, parsers[kind](col("body")))


@cache
def _classify_error(rtmp_app: str) -> Column:
    kind = col("kind")
    status_code = col("status_code")

    def is_incomplete(entry: Column) -> Column:
        is_in_scope = (kind != "rtmp") | entry["origin"].eqNullSafe(rtmp_app)
        is_missing_count = entry["count"].isNull() & (kind != "youtube_search")
        return is_in_scope & (entry["stream"].isNull() | is_missing_count)

    return (
        when(status_code.isNull(), NO_RESPONSE)
        .when(status_code != 200, BAD_STATUS)
        .when(isnull("entries"), BAD_BODY)
        .when(exists("entries", is_incomplete), BAD_FIELD)
    )
