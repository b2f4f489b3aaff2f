"""Calibration of IP address counts to viewer counts, for players that send no viewer id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit

from airtally.analytics.audit import counts_by_method


def fit_uid_from_ip(history: DataFrame) -> DataFrame:
    """Fit a least-squares ``factor`` through the origin per stream, with its uncentred R-squared."""
    x = col("ip").cast("double")
    y = col("uid").cast("double")
    factor = F.sum(x * y) / F.sum(x * x)
    r_squared = least(factor * F.sum(x * y) / F.sum(y * y), lit(1.0))
    return (
        counts_by_method(history.filter(col("viewers") > 0), ["ip", "uid"])
        .groupBy("stream")
        .agg(
            count("*").alias("points"),
            factor.alias("factor"),
            r_squared.alias("explained"),
        )
    )
