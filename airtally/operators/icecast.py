"""Listener counts from the decoded status documents of Icecast servers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, try_sum

from airtally.sources.responses import flatten


def icecast_mounts(responses: DataFrame) -> DataFrame:
    """Return one row per mount in each valid document, and one row for each other document."""
    column_mapping = {"origin": "listenurl", "count": "listeners"}
    return flatten(responses, "icecast").withColumnsRenamed(column_mapping)


def icecast_counts(responses: DataFrame) -> DataFrame:
    """Sum listeners per tick and stream across the servers with a valid document.

    Mounts with the same name on one server are deduplicated, keeping the last one that has
    listeners. The sum is null on overflow.
    """
    return (
        icecast_mounts(responses)
        .filter(col("listeners") > 0)
        .groupBy("tick_ts", "endpoint", "stream")
        .agg(max_by("listeners", "pos").alias("listeners"))
        .groupBy("tick_ts", "stream")
        .agg(try_sum("listeners").alias("viewers"))
    )
