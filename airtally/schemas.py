"""Table schemas, keys and allowed values. All timestamps are UTC instants.

A *stream* is a media feed: an HLS or RTMP rendition, an Icecast mount or a video id.
A *tick* is one run of the per-minute job.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TIME = TimestampType()
TEXT = StringType()
LONG = LongType()
INT = IntegerType()
FLAG, BYTES = BooleanType(), BinaryType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Listed in the order that a run processes them.
SOURCES = ("hls", "rtmp", "icecast", "youtube")
POLLED_SOURCES = ("rtmp", "icecast", "youtube")

# Viewer key columns per counting method. All three count the same audience, so never sum them.
HLS_IDENTITY_COLUMNS = {"ip": ("ip",), "uid": ("uid",), "ip+uid": ("ip", "uid")}
HLS_METHODS = tuple(HLS_IDENTITY_COLUMNS)
LIVE_METHOD = "live"
METHODS = (*HLS_METHODS, LIVE_METHOD)

KIND_TO_SOURCE = {
    "rtmp": "rtmp",
    "icecast": "icecast",
    "youtube_search": "youtube",
    "youtube_video": "youtube",
}
KINDS = tuple(KIND_TO_SOURCE)

LOADS_SCHEMA = schema(ts=TIME, ip=TEXT, uid=LONG, stream=TEXT, landed_at=TIME)
LOAD_KEY = ("ts", "ip", "uid", "stream")

HISTORY_SCHEMA = schema(ts=TIME, source=TEXT, stream=TEXT, method=TEXT, viewers=LONG)
HISTORY_KEY = ("ts", "source", "stream", "method")

SNAPSHOT_SCHEMA = schema(source=TEXT, stream=TEXT, method=TEXT, ts=TIME, viewers=LONG)
SERIES_KEY = ("source", "stream", "method")

POLLS_SCHEMA = schema(
    tick_ts=TIME, kind=TEXT, endpoint=TEXT, status_code=INT, body=TEXT
)
POLL_KEY = ("tick_ts", "kind", "endpoint")

RUNS_SCHEMA = schema(tick_ts=TIME, source=TEXT, ok=FLAG, endpoint=TEXT, error=TEXT)
RUN_KEY = ("tick_ts", "source")

METRIC_KEY = ("tick_ts", "source", "stream")

TICKS_SCHEMA = schema(tick_ts=TIME, forced=FLAG)
REQUIRED_SERIES_SCHEMA = schema(source=TEXT, stream=TEXT)
INCOMING_COUNTS_SCHEMA = schema(schema(row_id=LONG), HISTORY_SCHEMA)
DUMP_LINES_SCHEMA = schema(line_id=LONG, file_name=TEXT, raw_line=TEXT)
