"""Test data builders and result comparison helpers. All hosts and addresses are synthetic."""

import json
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtally import schemas
from airtally.plans.staging import create_local_df

TABLE_SCHEMAS = {
    "playlist_loads": schemas.LOADS_SCHEMA,
    "status_polls": schemas.POLLS_SCHEMA,
    "viewer_history": schemas.HISTORY_SCHEMA,
    "viewer_snapshot": schemas.SNAPSHOT_SCHEMA,
    "incoming_counts": schemas.INCOMING_COUNTS_SCHEMA,
    "load_dump_lines": schemas.DUMP_LINES_SCHEMA,
    "run_ticks": schemas.TICKS_SCHEMA,
    "required_series": schemas.REQUIRED_SERIES_SCHEMA,
}


def at(time: str, day: int = 14) -> datetime:
    """Return the UTC timestamp for the given time and day in March 2025."""
    return datetime.fromisoformat(f"2025-03-{day:02} {time}").replace(tzinfo=UTC)


def create_loads_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Loads given as ``(ts, ip, uid, stream)``, each landing at once."""
    return create_local_df(
        spark, [(*row, row[0] or at("12:00")) for row in rows], schemas.LOADS_SCHEMA
    )


def create_ticks_df(spark: SparkSession, *times: datetime) -> DataFrame:
    """Create a DataFrame of non-forced ticks at the given times."""
    return create_local_df(
        spark, [(time, False) for time in times], schemas.TICKS_SCHEMA
    )


def make_rtmp_page(**applications: Sequence[tuple[str, object]]) -> str:
    """Build an RTMP status page from each application's ``(name, nclients)`` streams."""
    parts = []
    for application, streams in applications.items():
        streams_xml = "".join(
            f"<stream><name>{escape(name)}</name><nclients>{clients}</nclients></stream>"
            for name, clients in streams
        )
        parts.append(
            f"<application><name>{application}</name><live>{streams_xml}</live></application>"
        )
    return f"<rtmp><server>{''.join(parts)}</server></rtmp>"


def make_icecast_document(*mounts: tuple[str, object]) -> str:
    """Build an Icecast status document from ``(path, listeners)`` mounts.

    As on a real server, ``source`` is an object for one mount, an array for several, and
    omitted for none.
    """
    entries = [
        {"listenurl": f"http://radio.example/{path}", "listeners": n}
        for path, n in mounts
    ]
    source = {"source": entries[0] if len(entries) == 1 else entries} if entries else {}
    return json.dumps({"icestats": source})


def make_search_response(*video_ids: str) -> str:
    """Build the response body for a YouTube channel search."""
    return json.dumps(
        {"items": [{"id": {"videoId": video_id}} for video_id in video_ids]}
    )


def make_video_response(*viewer_counts: object) -> str:
    """Build the response body for a YouTube video lookup, with one item per viewer count."""
    return json.dumps(
        {
            "items": [
                {"liveStreamingDetails": {"concurrentViewers": n}}
                for n in viewer_counts
            ]
        }
    )


def write_parquet(path: Path, rows: Iterable[Sequence], schema: StructType) -> None:
    """Write ``rows`` to a single Parquet file."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_landed(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all landed tables to ``data_dir``; unspecified tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, ()), schema)
    return str(data_dir)


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query against the landed tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps normalized to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = []
    for column in (table.select(columns) if columns else table).columns:
        is_timestamp = pa.types.is_timestamp(column.type)
        values.append(
            (
                column.cast(pa.timestamp("us", "UTC")) if is_timestamp else column
            ).to_pylist()
        )
    return sorted(zip(*values, strict=True), key=_row_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two results are equal as multisets, within floating-point tolerance."""
    actual_rows = rows(actual)
    expected_rows = rows(expected)
    assert len(actual_rows) == len(expected_rows), (
        Counter(actual_rows) - Counter(expected_rows),
        Counter(expected_rows) - Counter(actual_rows),
    )
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        if row != expected_row:
            assert row == tuple(
                pytest.approx(x) if isinstance(x, float) else x for x in expected_row
            )


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return (
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    ).toString()


def count_shuffles(df: DataFrame) -> int:
    """Count the shuffles in the DataFrame's physical plan without executing it."""
    return (
        df.select("*")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count(" Exchange ")
    )


def _row_sort_key(row: tuple) -> list:
    return [(value is None, value) for value in row if not isinstance(value, float)]
