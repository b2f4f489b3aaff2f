"""Bot detection for monitors, scrapers and malfunctioning players.

A *client* is an IP address and viewer id pair. Each is scored from 0 to 1 on three signals:

* ``haste``: it reloads many times faster than the median client in the log.
* ``id_churn``: its id is one of many single-use ids from the same IP address and stream.
* ``endurance``: it is active for most of the time range that the log covers.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    median,
    struct,
    try_divide,
)

from airtally.functions.aggregates import minute_bitmask, time_span
from airtally.functions.clock import (
    MINUTE,
    SECOND,
    elapsed_micros,
    floor_time,
    to_micros,
    to_whole_units,
)
from airtally.operators.hls import (
    explode_minutes,
    hourly_presence,
    loads_by_minute,
    minute_viewers,
)
from airtally.plans.groups import repartition_by_row_count, with_group_aggregates
from airtally.plans.staging import checkpointed

CLIENT_KEY = ("ip", "uid")

_CHURN_PERIOD = timedelta(minutes=30)
# Being active throughout a log shorter than this is not evidence of automation.
_SHORTEST_SPAN = timedelta(hours=8)


def automated_client_scores(loads: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return each client's signals, their combined ``score`` and an ``automated`` flag."""
    activity = checkpointed(_client_activity(loads))
    aggregates = [*_sums("loads", "reloads", "busy"), *time_span("first_ts", "last_ts")]
    clients = checkpointed(
        activity.groupBy(*CLIENT_KEY, "period")
        .agg(*aggregates, bit_count(bit_or("minutes")).alias("minutes"))
        .groupBy(*CLIENT_KEY)
        .agg(*aggregates, *_sums("minutes"))
        .withColumn(
            "reload_seconds", try_divide(col("busy") / to_micros(SECOND), "reloads")
        )
    )
    # Intervals are under a minute, so rounding up to 0.1 s limits the median to 600 distinct values.
    median_reload_seconds, log_minutes = clients.select(
        median(ceil(col("reload_seconds") * 10)) / 10,
        to_whole_units(elapsed_micros(F.min("first_ts"), F.max("last_ts")), MINUTE) + 1,
    ).first()

    log2_rate_ratio = log2(lit(median_reload_seconds) / col("reload_seconds"))
    confidence = col("reloads") / (col("reloads") + 3)
    active_fraction = col("minutes") / max(log_minutes or 0, _SHORTEST_SPAN // MINUTE)
    signals = {
        "haste": _ramp(log2_rate_ratio, 1, 3) * confidence,
        "id_churn": coalesce("id_churn", lit(0.0)),
        "endurance": _ramp(active_fraction, 0.5, 0.9),
    }
    score = 1 - (1 - col("haste")) * (1 - col("id_churn")) * (1 - col("endurance"))
    return (
        clients.join(_id_churn_scores(activity), list(CLIENT_KEY), "left")
        .withColumns(signals)
        .select(
            *CLIENT_KEY,
            "loads",
            "minutes",
            "reload_seconds",
            *signals,
            score.alias("score"),
        )
        .withColumn("automated", col("score") >= threshold)
    )


def human_minute_viewers(loads: DataFrame, scores: DataFrame) -> DataFrame:
    """Return per-minute HLS counts, excluding the clients that ``scores`` flags as automated.

    Reloads are aggregated before the join, so a malfunctioning player cannot skew a single task.
    """
    automated_clients = scores.filter("automated").select(*CLIENT_KEY)
    human_presence = hourly_presence(loads).join(
        automated_clients, list(CLIENT_KEY), "left_anti"
    )
    return minute_viewers(explode_minutes(human_presence))


def _client_activity(loads: DataFrame) -> DataFrame:
    """Aggregate activity per client, stream and ``period``, with ``minutes`` as a bitmask.

    ``reloads`` counts the loads after the first in each minute, and ``busy`` is the total time
    between each minute's first and last load.
    """
    group_keys = [*CLIENT_KEY, "stream", "minute_ts"]
    return (
        repartition_by_row_count(
            loads_by_minute(loads).select(*group_keys, "ts"), loads.count(), *group_keys
        )
        .distinct()
        .groupBy(*group_keys)
        .agg(
            count("*").alias("loads"),
            elapsed_micros(F.min("ts"), F.max("ts")).alias("busy"),
        )
        .withColumn("reloads", col("loads") - 1)
        .groupBy(
            *CLIENT_KEY,
            "stream",
            floor_time("minute_ts", _CHURN_PERIOD).alias("period"),
        )
        .agg(
            *_sums("loads", "reloads", "busy"),
            *time_span("minute_ts", "minute_ts"),
            minute_bitmask("minute_ts").alias("minutes"),
        )
    )


def _sums(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def _id_churn_scores(activity: DataFrame) -> DataFrame:
    """Score single-use ids by their combined share of the loads per IP address, stream and period.

    A busy proxy also has single-use ids, but they make up little of its traffic.
    """
    group_keys = ["ip", "stream", "period"]
    single_use_ids = (
        activity.groupBy("uid")
        .agg(F.sum("loads").alias("total"), F.min(struct(*group_keys)).alias("only"))
        .filter(col("total") == 1)
        .select("only.*", "uid")
    )
    traffic = activity.groupBy(*group_keys).agg(F.sum("loads").alias("loads"))
    id_count = count("uid")
    load_count = F.sum("loads")
    churn = (id_count / load_count * (id_count - 1) / (id_count + 1)).alias("id_churn")
    combined = checkpointed(
        single_use_ids.unionByName(traffic, allowMissingColumns=True)
    )
    scored = with_group_aggregates(
        combined, group_keys, churn, spread_by=["uid"], having=col("id_churn") > 0
    )
    return scored.filter(isnotnull("uid")).select(*CLIENT_KEY, "id_churn")


def _ramp(value: Column, low: float, high: float) -> Column:
    """Scale ``value`` linearly from [``low``, ``high``] to [0, 1] and clamp it. Null maps to 0."""
    return least(greatest((value - low) / (high - low), lit(0.0)), lit(1.0))
