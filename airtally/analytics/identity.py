"""Identity resolution reports on how IP addresses and viewer IDs map to each other."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lit,
    row_number,
    when,
)

from airtally.functions.aggregates import peak_candidate
from airtally.functions.clock import HOUR, floor_time
from airtally.operators.hls import loads_by_minute, valid_loads
from airtally.plans.components import label_connected_nodes
from airtally.plans.groups import with_group_aggregates
from airtally.plans.staging import checkpointed

STREAM_MINUTE_KEY = ("stream", "minute_ts")


def shared_addresses(loads: DataFrame) -> DataFrame:
    """Return IP addresses used by multiple viewers of the same stream in the same minute."""
    is_stream_minute_row = isnotnull("stream")
    uid_peak_candidate = peak_candidate(col("count"), "minute_ts")
    # Grouping sets produce the (ip, stream, minute) rows and the (ip, uid) rows in a single pass.
    return (
        _distinct_minute_identities(loads)
        .groupingSets(
            [["ip", *STREAM_MINUTE_KEY], ["ip", "uid"]], "ip", *STREAM_MINUTE_KEY, "uid"
        )
        .count()
        .groupBy("ip", "stream")
        .agg(
            count("uid").alias("uids"),
            F.max(when(is_stream_minute_row, uid_peak_candidate)).alias("peak"),
            F.sum(when(is_stream_minute_row, col("count") - 1)).alias("hidden"),
        )
        .groupBy("ip")
        .agg(
            F.sum("uids").alias("uids"),
            count("stream").alias("streams"),
            F.max("peak")["value"].alias("peak_uids"),
            F.max("peak")["at"].alias("peak_minute"),
            F.sum("hidden").alias("hidden_viewer_minutes"),
        )
        .filter(col("peak_uids") > 1)
    )


def heavy_hitter_addresses(loads: DataFrame, k: int = 100) -> DataFrame:
    """Return IP addresses that sent at least ``1 / k`` of an hour's requests, using exact counts.

    At most ``k`` addresses can reach that share, so each task only needs to emit its top ``k``.
    """
    request_counts = (
        valid_loads(loads)
        .groupBy(floor_time("ts", HOUR).alias("hour_ts"), "ip")
        .agg(count("*").alias("requests"))
    )
    hourly_totals = request_counts.groupBy("hour_ts").agg(
        F.sum("requests").alias("hour_requests")
    )
    rank = row_number().over(
        Window.partitionBy("hour_ts").orderBy(desc("requests"), "ip")
    )
    return (
        request_counts.withColumn("place", rank)
        .filter(col("place") <= k)
        .join(hourly_totals, "hour_ts")
        .filter(col("requests") * k >= col("hour_requests"))
        .drop("place")
    )


def viewer_identity_groups(loads: DataFrame) -> DataFrame:
    """Assign each viewer ID to its connected component, linking IDs that share an IP address."""
    pairs = checkpointed(valid_loads(loads).select("uid", "ip").distinct())
    # Attribute each address to its smallest viewer ID so the group sum counts it only once.
    min_uid_by_ip = pairs.groupBy("ip").agg(F.min("uid").alias("uid"))
    viewers = (
        pairs.select("uid")
        .unionByName(min_uid_by_ip, allowMissingColumns=True)
        .groupBy("uid")
        .agg(count("ip").alias("addresses"))
        .join(label_connected_nodes(pairs, "uid", "ip"), "uid", "left")
        .withColumn("root", coalesce("root", "uid"))
    )
    return with_group_aggregates(
        checkpointed(viewers),
        ["root"],
        F.min("uid").alias("group_uid"),
        count("*").alias("group_uids"),
        F.sum("addresses").alias("group_addresses"),
        spread_by=["uid"],
    ).drop("root", "addresses")


def linked_minute_viewers(loads: DataFrame) -> DataFrame:
    """Count viewers per stream and minute, treating a shared IP address or ID as one person.

    Each address starts as one viewer. Addresses are merged only when a viewer ID appears on several
    of them within the minute, which keeps the graph much smaller than the log.
    """
    pairs = checkpointed(_distinct_minute_identities(loads))
    merged_counts = (
        label_connected_nodes(pairs, "ip", "uid", STREAM_MINUTE_KEY)
        .groupBy(*STREAM_MINUTE_KEY)
        .agg(count_if(col("ip") != col("root")).alias("merged"))
    )
    linked_viewers = col("ips") - coalesce("merged", lit(0))
    return (
        pairs.groupBy(*STREAM_MINUTE_KEY)
        .agg(
            count_distinct("ip").alias("ips"),
            count_distinct("uid").alias("uids"),
            count("*").alias("pairs"),
        )
        .join(merged_counts, list(STREAM_MINUTE_KEY), "left")
        .select(
            *STREAM_MINUTE_KEY, linked_viewers.alias("linked"), "ips", "uids", "pairs"
        )
    )


def _distinct_minute_identities(loads: DataFrame) -> DataFrame:
    return loads_by_minute(loads).select(*STREAM_MINUTE_KEY, "ip", "uid").distinct()
