"""Test skew-resistant helpers against brute-force results and check the main physical plans."""

from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
    when,
)

from airtally.functions.clock import MINUTE
from airtally.plans.components import label_connected_nodes
from airtally.plans.cooccurrence import count_shared_members
from airtally.plans.groups import salted_join, build_series_grid, with_group_aggregates
from airtally.plans.intervals import join_trailing_window
from airtally.plans.staging import (
    checkpointed,
    create_local_df,
    own_scratch,
    get_shared_dir,
)
from airtally.queries import counts, history, responses, viewers
from airtally.schemas import INT, LONG, TEXT, schema
from tests.support import at, get_final_plan, rows, create_ticks_df


@pytest.fixture
def plain_shuffles(spark):
    """Disable automatic broadcast joins and AQE so small inputs are shuffled like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def reference_components(pairs):
    """Return connected components with more than one node, computed by merging overlapping sets."""
    nodes_by_link = defaultdict(set)
    for scope, node, link_key in pairs:
        nodes_by_link[scope, link_key].add((scope, node))
    components = []
    for nodes in nodes_by_link.values():
        merged = nodes.union(
            *(component for component in components if component & nodes)
        )
        components = [
            component for component in components if not component & nodes
        ] + [merged]
    return {frozenset(component) for component in components if len(component) > 1}


def test_connected_components_match_reference_on_chain_star_and_random_graphs(spark):
    rng = Random(0)
    node_ids = rng.sample(range(300), 300)
    chain_pairs = {
        (0, str(node_ids[i + offset]), i) for i in range(299) for offset in (0, 1)
    }
    star_pairs = {(1, str(node), 0) for node in range(200)} | {(1, "", 1)}
    random_pairs = {
        (2, str(rng.randrange(150)), rng.randrange(150)) for _ in range(200)
    }
    pairs = chain_pairs | star_pairs | random_pairs
    pairs_df = create_local_df(spark, pairs, schema(scope=INT, name=TEXT, via=LONG))

    labels = rows(label_connected_nodes(pairs_df, "name", "via", ["scope"]))
    components = defaultdict(set)
    for scope, node, root in labels:
        components[scope, root].add((scope, node))
    assert set(map(frozenset, components.values())) == reference_components(pairs)
    assert all(root in members for root, members in components.items())
    assert len(labels) == sum(map(len, components.values()))


@pytest.mark.parametrize("items_per_block", [1, 4, 1000])
def test_shared_members_are_counted_once_for_any_block_size(spark, items_per_block):
    rng = Random(0)
    baskets = [
        range(40),
        range(40),
        *(rng.sample(range(12), rng.randint(1, 6)) for _ in range(200)),
    ]
    memberships = [
        (member, item) for member, items in enumerate(baskets) for item in items
    ]
    memberships_df = create_local_df(spark, memberships, schema(member=LONG, item=LONG))
    expected = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    counts_df = count_shared_members(memberships_df, "member", "item", items_per_block)
    assert rows(counts_df) == sorted((*pair, count) for pair, count in expected.items())


def test_group_aggregates_match_window_without_partition_skew(spark, plain_shuffles):
    skewed_df = spark.range(4000).withColumn(
        "key", when(col("id") < 3600, 0).otherwise(col("id"))
    )
    result_df = with_group_aggregates(
        skewed_df, ["key"], F.sum("id").alias("total"), spread_by=["id"]
    )
    expected_df = skewed_df.withColumn(
        "total", F.sum("id").over(Window.partitionBy("key"))
    )
    assert rows(result_df, "id", "key", "total") == rows(expected_df)
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in result_df.select(spark_partition_id(), "total").collect()
    )
    assert max(partition_sizes.values()) < 2000


def test_trailing_window_join_spreads_skewed_minute_across_partitions(
    spark, plain_shuffles
):
    ts = timestamp_micros(unix_micros(lit(at("12:00"))) + col("id"))
    loads_df = spark.range(4000).select(ts.alias("ts"), lit("tv").alias("stream"))
    joined_df = join_trailing_window(
        loads_df, create_ticks_df(spark, at("12:00:30")), MINUTE, include_start=True
    )
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in joined_df.select(spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 4000 and max(partition_sizes.values()) < 2000


def test_salted_join_spreads_hot_key_and_keeps_unmatched_rows(spark, plain_shuffles):
    skewed_df = spark.range(4000).withColumn("key", greatest(col("id"), lit(3990)))
    lookup_df = spark.range(3995).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], spread_by=["id"], how="left")
    assert rows(joined_df) == rows(skewed_df.join(lookup_df, "key", "left"))
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in joined_df.select(spark_partition_id(), "value").collect()
    )
    assert max(partition_sizes.values()) < 2000


@pytest.mark.parametrize("per_list", [3, 100])
def test_series_grid_builds_all_combinations_without_join(spark, per_list):
    grid_df = build_series_grid(
        spark.range(4).toDF("time"), spark.range(10).toDF("series"), per_list
    )
    assert rows(grid_df) == [
        (time, series) for time in range(4) for series in range(10)
    ]
    assert "Join" not in get_final_plan(grid_df) and "Cartesian" not in get_final_plan(
        grid_df
    )


def test_scratch_cleanup_removes_only_its_own_directory(spark):
    existing_df = checkpointed(spark.range(3))
    with own_scratch(spark):
        scratch_dir = Path(urlparse(get_shared_dir(spark)).path)
        checkpointed(spark.range(3))
        assert any(scratch_dir.iterdir())
    assert not scratch_dir.exists()
    assert existing_df.count() == checkpointed(spark.range(3)).count() == 3


@pytest.mark.parametrize(
    "query",
    [
        counts.minute_viewers,
        counts.approx_minute_viewers,
        responses.rtmp_edge_viewers,
        responses.edge_balance,
        responses.youtube_backfill,
        responses.poll_errors,
        history.top_streams,
        history.daily_stream_summary,
        viewers.unique_reach,
        viewers.peak_current_viewers,
        viewers.shared_addresses,
        viewers.heavy_addresses,
    ],
)
def test_plan_scans_once_and_avoids_cross_joins_single_partitions_and_python_udfs(
    spark, samples, query
):
    plan = get_final_plan(query(spark, str(samples / "sf0.001")))
    assert plan.count("FileScan") == 1
    for forbidden_node in ("Cartesian", "NestedLoop", "SinglePartition", "EvalPython"):
        assert forbidden_node not in plan


@pytest.mark.parametrize(
    "query",
    [
        counts.current_viewers,
        counts.fresh_snapshot,
        responses.broadcast_onset,
        history.zero_filled_history,
    ],
)
def test_time_range_and_grid_queries_use_equi_joins(spark, samples, query):
    plan = get_final_plan(query(spark, str(samples / "sf0.001")))
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_top_streams_applies_partial_limit_before_shuffle(spark, samples):
    plan = get_final_plan(history.top_streams(spark, str(samples / "sf0.001")))
    assert "row_number(), 10, Partial" in plan


def test_quota_report_prunes_body_column(spark, samples):
    assert "body" not in get_final_plan(
        responses.youtube_quota_use(spark, str(samples / "sf0.001"))
    )
