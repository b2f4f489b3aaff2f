"""Test sketch estimates against exact counts and evaluate models on held-out data."""

from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from airtally.analytics import sketches
from airtally.functions.clock import MINUTE, SECOND
from airtally.jobs.maintenance import update_reach_sketches
from airtally.models import automation
from airtally.models.automation import automated_client_scores
from airtally.models.departures import predict_viewer_departures
from airtally.models.forecast import viewer_forecast
from airtally.models.piecewise import PiecewiseLinear
from airtally.models.segments import FEATURE_COLUMNS, viewer_segments
from airtally.queries import (
    counts,
    counts_sql,
    history,
    history_sql,
    viewers,
    viewers_sql,
)
from airtally.sources.landed import LandedTables
from tests.support import (
    assert_same_rows,
    at,
    create_loads_df,
    rows,
    run_sql,
    write_landed,
)


@pytest.fixture(params=["sample", "awkward"])
def tables(request, samples, awkward_dir) -> str:
    return str(samples / "sf0.01") if request.param == "sample" else awkward_dir


@pytest.fixture(scope="module")
def sample(spark, samples) -> LandedTables:
    return LandedTables(spark, str(samples / "sf0.01"))


def assert_close(estimated, exact, keys: int):
    """Assert that the first ``keys`` columns match and each estimate is within 1 or 3% of exact."""
    for row, exact_row in zip(rows(estimated), rows(exact), strict=True):
        assert row[:keys] == exact_row[:keys]
        assert row[keys:] == pytest.approx(exact_row[keys:], rel=0.03, abs=1)


def test_approx_minute_viewers_is_within_tolerance(spark, tables):
    exact = run_sql(tables, counts_sql.MINUTE_VIEWERS).drop_columns("source")
    assert_close(counts.approx_minute_viewers(spark, tables), exact, keys=3)


def test_sketch_stays_small_and_accurate_at_high_cardinality(spark):
    loads_df = spark.range(300_000).select(
        lit(at("12:00")).alias("ts"),
        (col("id") % 50_000).cast("string").alias("ip"),
        col("id").alias("uid"),
        lit("tv").alias("stream"),
    )
    estimates = dict(
        rows(sketches.approx_minute_viewers(loads_df), "method", "viewers")
    )
    assert estimates == pytest.approx(
        {"ip": 50_000, "uid": 300_000, "ip+uid": 300_000}, rel=0.03
    )
    assert len(sketches.hourly_sketches(loads_df).first().sketch) < 17_000


def test_reach_from_stored_sketches_is_within_tolerance(spark, tables):
    exact_sql = f"""
        SELECT DISTINCT stream, hour_ts,
               count(DISTINCT uid) OVER (PARTITION BY stream, hour_ts),
               count(DISTINCT uid) OVER (PARTITION BY stream ORDER BY hour_ts),
               count(DISTINCT uid) OVER (PARTITION BY hour_ts)
        FROM (SELECT *, date_trunc('hour', ts) AS hour_ts FROM ({counts_sql.VALID_LOADS}))
    """
    assert_close(
        viewers.reach_summaries(spark, tables), run_sql(tables, exact_sql), keys=2
    )


def test_sketches_retain_viewers_purged_from_log(spark, store):
    for uids in ((1, 2), (2, 3)):
        update_reach_sketches(
            store,
            create_loads_df(spark, [(at("12:00"), "a", uid, "tv") for uid in uids]),
        )
    assert rows(sketches.reach_estimates(store.reach.read()), "hour_uids") == [(3,)]


def test_session_quantiles_are_within_rank_tolerance(spark, tables):
    lengths_sql = f"""
        SELECT stream, list_sort(list((epoch_us(ended_at) - epoch_us(started_at)) // 1000000))
        FROM ({viewers_sql.VIEWER_SESSIONS}) GROUP BY stream
    """
    exact = dict(rows(run_sql(tables, lengths_sql)))
    estimated = rows(viewers.session_length_quantiles(spark, tables))
    assert {stream: n for stream, n, *_ in estimated} == {
        s: len(lengths) for s, lengths in exact.items()
    }
    for stream, session_count, *quantiles in estimated:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            rank = int(probability * session_count)
            assert value in exact[stream][max(rank - 1, 0) : rank + 1]


def test_fits_slope_per_cell_and_uses_global_slope_for_unseen_cell(spark):
    train_df = spark.range(2000).selectExpr(
        "int(id % 2) AS cell",
        "id / 2000 AS x",
        "x * (2 + cell * 2) AS target",
        "1D AS weight",
    )
    model = PiecewiseLinear.fit(train_df, cells=3, prior={"x": 0.0}, strength=0.01)
    assert model.coefficients.ravel() == pytest.approx([2, 4, 3], abs=0.01)


def test_forecasts_cover_every_example(spark, tables):
    examples_sql = f"""
        SELECT source, stream, method, now.minute_ts, now.viewers, later.viewers
        FROM ({history_sql.PUBLISHED_VALUES}) now
        JOIN ({history_sql.PUBLISHED_VALUES}) later USING (source, stream, method)
        WHERE later.minute_ts = now.minute_ts + INTERVAL 10 MINUTE
          AND now.minute_ts >= '{history.TRAIN_BEFORE}'
    """
    forecasts = history.viewer_forecast(spark, tables).toArrow()
    assert_same_rows(forecasts.drop_columns("predicted"), run_sql(tables, examples_sql))
    assert all(0 <= value < np.inf for value in forecasts["predicted"].to_pylist())


def test_forecast_beats_naive_baseline_on_held_out_days(spark, sample):
    holdout_df = history.viewer_forecast(spark, sample.folder)
    model_error, baseline_error = holdout_df.selectExpr(
        "sum(abs(actual - predicted))", "sum(abs(actual - viewers))"
    ).first()
    assert model_error < 0.75 * baseline_error


def test_forecast_is_independent_of_future_rows_and_partitioning(sample):
    cutoff = at("23:15", 12)
    full_df = viewer_forecast(sample.history, history.TRAIN_BEFORE).where(
        col("minute_ts") < cutoff
    )
    truncated_df = viewer_forecast(
        sample.history.where(col("ts") < cutoff).repartition(7), history.TRAIN_BEFORE
    )
    assert rows(truncated_df.drop("actual")) == rows(full_df.drop("actual")) != []


def test_departure_scores_cover_every_example(spark, tables):
    examples_sql = f"""
        WITH presence AS ({viewers_sql.PRESENCE})
        SELECT *, (stream, uid, minute_ts + INTERVAL 1 MINUTE) NOT IN (FROM presence)
        FROM presence
        WHERE minute_ts >= '{viewers.TRAIN_BEFORE}'
          AND minute_ts < (SELECT max(minute_ts) FROM presence)
    """
    scores = viewers.viewer_leave_model(spark, tables).toArrow()
    assert_same_rows(scores.drop_columns("p_depart"), run_sql(tables, examples_sql))
    assert all(0 <= value <= 1 for value in scores["p_depart"].to_pylist())


def test_departure_scores_beat_constant_baseline_on_held_out_minutes(spark, sample):
    holdout_df = viewers.viewer_leave_model(spark, sample.folder).withColumn(
        "y", expr("int(departed)")
    )
    model_mse, baseline_mse = holdout_df.selectExpr(
        "avg(pow(y - p_depart, 2))", "var_pop(y)"
    ).first()
    assert model_mse < 0.5 * baseline_mse


def test_departure_scores_are_independent_of_future_and_duplicate_loads(sample):
    cutoff = at("23:40")
    full_df = predict_viewer_departures(sample.loads, viewers.TRAIN_BEFORE).where(
        col("minute_ts") < cutoff
    )
    past_loads_df = sample.loads.where(col("ts") < cutoff)
    truncated_df = predict_viewer_departures(
        past_loads_df.union(past_loads_df), viewers.TRAIN_BEFORE
    )
    assert rows(truncated_df.drop("departed")) == rows(full_df.drop("departed")) != []


def test_segments_are_compact_and_assign_viewers_to_nearest_centroid(sample):
    segments_pdf = viewer_segments(sample.loads).toPandas()
    points = np.log(segments_pdf[list(FEATURE_COLUMNS)].to_numpy())
    labels = segments_pdf["segment"].to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).all()
    assert (
        distances.min(axis=1).sum() < 0.25 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_small_outlier_cluster_gets_its_own_segment(spark, tmp_path):
    inliers = 2 * list(product(range(12, 25), repeat=3))
    outliers = [(minutes, 1, 1) for minutes in range(600, 606)]
    loads = [
        (
            at("10:00") + n % minutes * MINUTE,
            str(n % addresses),
            uid,
            str(n % streams),
            at("10:00"),
        )
        for uid, (minutes, streams, addresses) in enumerate(inliers + outliers)
        for n in range(max(minutes, streams, addresses))
    ]
    segments_df = viewers.viewer_segments(
        spark, write_landed(tmp_path, playlist_loads=loads)
    )
    assert rows(segments_df.where("segment = 4"), *FEATURE_COLUMNS) == outliers


def test_segments_have_exact_features_and_are_independent_of_partitioning(
    spark, tables
):
    features_sql = f"""
        SELECT uid, count(DISTINCT minute_ts), count(DISTINCT stream), count(DISTINCT ip)
        FROM ({counts_sql.VALID_LOADS}) GROUP BY uid
    """
    segments_df = viewers.viewer_segments(spark, tables)
    assert_same_rows(segments_df.drop("segment"), run_sql(tables, features_sql))
    assert rows(
        viewer_segments(LandedTables(spark, tables).loads.repartition(7))
    ) == rows(segments_df)


def test_fewer_distinct_viewers_than_segments(spark):
    loads = [(at("12:00"), "a", 1, "tv"), (at("12:01"), "a", 1, "tv")]
    loads += [(at("12:00"), "a", uid, "tv") for uid in (2, 3)]
    assert rows(viewer_segments(create_loads_df(spark, loads)), "uid", "segment") == [
        (1, 1),
        (2, 0),
        (3, 0),
    ]


def test_flags_synthetic_bots_but_not_humans(spark, tmp_path):
    def make_session_loads(ip, uids, interval_seconds):
        start = at("10:00") + rng.randrange(20) * MINUTE
        return [
            (start + n * interval_seconds * SECOND, ip, uid, "tv")
            for n, uid in enumerate(uids)
        ]

    rng, human_loads = Random(0), []
    for uid in range(200):
        ip = "proxy" if uid % 3 == 0 else f"home-{uid}"
        human_loads += make_session_loads(
            ip, [uid] * rng.choice([1, 2, 30, 60, 600]), rng.uniform(6, 20)
        )
    double_click_loads = make_session_loads("hasty-home", [500, 500], 0.2)
    bot_loads = [
        *make_session_loads("runaway", [1000] * 200, 0.5),
        *make_session_loads("forgetful", range(2000, 2040), 10),
        *make_session_loads("monitor", [3000] * 700, 60),
    ]
    loads = [(*load, load[0]) for load in human_loads + double_click_loads + bot_loads]
    landed = LandedTables(spark, write_landed(tmp_path / "all", playlist_loads=loads))

    scores_df = automated_client_scores(landed.loads)
    assert scores_df.where("score IS NULL OR score NOT BETWEEN 0 AND 1").count() == 0
    assert set(rows(scores_df.where("automated"), "ip", "uid")) == {
        load[1:3] for load in bot_loads
    }

    human_only_dir = write_landed(
        tmp_path / "people", playlist_loads=loads[: -len(bot_loads)]
    )
    expected = run_sql(human_only_dir, counts_sql.MINUTE_VIEWERS)
    assert_same_rows(viewers.human_minute_viewers(spark, landed.folder), expected)


def test_every_client_gets_one_score(spark, tables):
    clients = run_sql(
        tables, f"SELECT DISTINCT ip, uid FROM ({counts_sql.VALID_LOADS})"
    )
    scores_df = viewers.automated_client_scores(spark, tables).where(
        "score BETWEEN 0 AND 1"
    )
    assert_same_rows(scores_df.select("ip", "uid"), clients)


def test_client_scoring_preaggregates_by_half_hour_and_stream(spark, monkeypatch):
    checkpointed_dfs = []
    monkeypatch.setattr(
        automation, "checkpointed", lambda df: checkpointed_dfs.append(df) or df
    )
    times = [at("12:00") + 20 * n * SECOND for n in range(180)] * 2
    loads_df = create_loads_df(spark, product(times, ["a"], [1], ["tv", "radio"]))
    scores_df = automated_client_scores(loads_df)
    assert rows(scores_df, "loads", "minutes", "reload_seconds") == [(360, 60, 20.0)]
    assert max(df.count() for df in checkpointed_dfs) == 4
