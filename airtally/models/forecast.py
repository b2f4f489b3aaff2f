"""Short-term viewer count forecasts for each series.

A broadcast's audience grows, plateaus and declines, so the forecast is a linear combination of
moving averages over several windows, with separate coefficients for each broadcast age bucket.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, isnotnull, lag, lit, when

from airtally.analytics.trends import minute_values, published_rows
from airtally.functions.clock import MINUTE, period_number
from airtally.models.piecewise import PiecewiseLinear
from airtally.plans.staging import checkpointed
from airtally.schemas import SERIES_KEY
from airtally.settings import DEFAULT_SETTINGS

HORIZON = timedelta(minutes=10)

# Age bucket boundaries, in minutes since the broadcast started.
_AGES = (1, 2, 3, 5, 8, 12, 17, 23, 30, 40, 60, 120)
# The prior is a naive forecast, which carries the current value forward.
_NAIVE_COEFFICIENTS = {"now": 1.0, "recent": 0.0, "settled": 0.0, "usual": 0.0}
_REWEIGHTING_ITERATIONS = 3


def viewer_forecast(
    history: DataFrame,
    train_before: datetime,
    horizon: timedelta = HORIZON,
    huber_delta: float = 0.25,
) -> DataFrame:
    """Train on the rows before ``train_before`` and forecast from every minute from then on.

    ``predicted`` uses no rows after its minute. ``actual`` is the value ``horizon`` later, and is
    null where the history has no such value, as in its latest minutes.

    The fit uses Huber loss: residuals above ``huber_delta`` times the series' scale are penalised
    linearly rather than quadratically, so outliers in the counts cannot dominate it.
    """
    examples = checkpointed(_build_examples(history, horizon))
    in_training_period = col("minute_ts") <= train_before - horizon - MINUTE
    target = col("actual") / col("weight")
    training = examples.filter(in_training_period & isnotnull("actual")).withColumn(
        "target", target
    )
    estimate = col("now")
    for _ in range(_REWEIGHTING_ITERATIONS):
        huber_weight = huber_delta / greatest(
            F.abs(col("target") - estimate), lit(huber_delta)
        )
        reweighted = training.withColumn("weight", col("weight") * huber_weight)
        model = PiecewiseLinear.fit(
            reweighted, len(_AGES) + 1, _NAIVE_COEFFICIENTS, strength=10.0
        )
        estimate = model.predict()
    predicted = greatest(estimate * col("weight"), lit(0.0))
    return examples.filter(col("minute_ts") >= train_before).select(
        *SERIES_KEY, "minute_ts", "viewers", "actual", predicted.alias("predicted")
    )


def _build_examples(history: DataFrame, horizon: timedelta) -> DataFrame:
    """Build features normalised by ``weight``, the series' scale.

    Using the scale as the sample weight makes the loss track absolute error.
    """
    minute = col("minute")
    horizon_minutes = horizon // MINUTE
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(minute)
    cumulative_window = series_window.rowsBetween(Window.unboundedPreceding, 0)
    is_same_broadcast = (
        minute - lag(minute).over(series_window)
        < DEFAULT_SETTINGS.onset_lookback // MINUTE
    )
    features = {
        "now": col("viewers").cast("double"),
        "recent": avg("viewers").over(series_window.rangeBetween(-3, 0)),
        "settled": avg("viewers").over(series_window.rangeBetween(-15, 0)),
        "usual": avg("viewers").over(cumulative_window),
    }
    age = minute - F.max("opened").over(cumulative_window)
    return (
        minute_values(published_rows(history))
        .withColumn("minute", period_number("minute_ts", MINUTE))
        .withColumns(
            {
                **features,
                "actual": F.max("viewers").over(
                    series_window.rangeBetween(horizon_minutes, horizon_minutes)
                ),
                "opened": when(is_same_broadcast, None).otherwise(minute),
            }
        )
        .withColumns({"age": age, "weight": greatest(*map(F.abs, features), lit(1.0))})
        .select(
            *SERIES_KEY,
            *("minute_ts", "viewers", "actual", "weight"),
            *((col(name) / col("weight")).alias(name) for name in features),
            sum((col("age") >= boundary).cast("int") for boundary in _AGES).alias(
                "cell"
            ),
        )
    )
