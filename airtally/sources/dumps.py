"""CSV dumps of the playlist log, one ``ts,ip,uid,stream`` record per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    lit,
    monotonically_increasing_id,
    when,
)

from airtally.functions.parsing import (
    parse_csv_fields,
    decimal_integer,
    offset_timestamp,
)
from airtally.plans.staging import checkpointed
from airtally.schemas import LOAD_KEY

CSV_HEADER = ",".join(LOAD_KEY)
REJECTED_OUTCOMES = ("malformed", "missing", "bad_ts", "bad_uid")


def read_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or compressed dumps, checkpointed so that ``line_id`` is stable across retries."""
    return checkpointed(
        spark.read.text(path).select(
            monotonically_increasing_id().alias("line_id"),
            col("_metadata.file_name").alias("file_name"),
            col("value").alias("raw_line"),
        )
    )


def parse_dump_lines(lines_df: DataFrame) -> DataFrame:
    """Add an ``outcome`` to every line, and populate the typed load columns for ``loaded`` lines.

    The other outcomes are ``blank``, ``header`` and the four in ``REJECTED_OUTCOMES``.
    """
    line, fields = col("raw_line"), col("fields")
    ts, ip, uid, stream = (fields[index] for index in range(len(LOAD_KEY)))
    typed_df = lines_df.withColumn(
        "fields", parse_csv_fields(line, len(LOAD_KEY))
    ).withColumns(
        {
            "ts": offset_timestamp(ts),
            "ip": ip,
            "uid": when(~uid.startswith("+"), decimal_integer(uid)),
            "stream": stream,
        }
    )
    outcome = (
        when(line.isNull() | (line == ""), "blank")
        .when(line == CSV_HEADER, "header")
        .when(fields.isNull(), "malformed")
        .when(array_contains(fields, ""), "missing")
        .when(col("ts").isNull(), "bad_ts")
        .when(col("uid").isNull(), "bad_uid")
        .otherwise("loaded")
    )
    return typed_df.withColumn("outcome", outcome).select(
        *lines_df.columns,
        "outcome",
        *(when(col("outcome") == "loaded", col(name)).alias(name) for name in LOAD_KEY),
    )


def mark_duplicates(parsed_df: DataFrame) -> DataFrame:
    """Set the outcome to ``duplicate`` for all but the first occurrence of each load.

    First occurrences are joined back on the unique ``line_id``, so heavily duplicated loads do not
    cause partition skew. ``parsed_df`` is scanned twice.
    """
    is_loaded = col("outcome") == "loaded"
    first_lines_df = (
        parsed_df.filter(is_loaded)
        .groupBy(*LOAD_KEY)
        .agg(F.min("line_id").alias("line_id"))
        .select("line_id", lit(True).alias("first"))
    )
    outcome = when(is_loaded & col("first").isNull(), "duplicate").otherwise(
        col("outcome")
    )
    return (
        parsed_df.join(first_lines_df, "line_id", "left")
        .withColumn("outcome", outcome)
        .drop("first")
    )
