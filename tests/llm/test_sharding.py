"""Tests that stratified sharding matches a global sort and maintains its invariants."""

from collections import Counter, defaultdict
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, row_number, xxhash64

from airtally.llm import queries
from airtally.llm.sharding import assign_shards, write_shards
from airtally.plans.staging import session_settings
from tests.llm.corpus import (
    create_df,
    make_edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_final_plan, rows

SOURCES = ["hot"] * 2001 + ["warm"] * 500 + ["twin"] * 500 + [None] * 43 + ["rare"] * 3


def create_corpus_df(spark, sources=SOURCES):
    return with_conflicting_columns(
        create_df(spark, enumerate(sources), "doc_id bigint, source string")
    )


def assert_balanced_and_contiguous(assignments, num_shards):
    slots_by_shard = defaultdict(list)
    for shard, slot in sorted(assignments):
        slots_by_shard[shard].append(slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(assignments) and max(sizes) - min(sizes) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_order_matches_global_sort_by_fractional_rank(spark):
    docs = create_corpus_df(spark)
    source_window = Window.partitionBy("source")
    rank = row_number().over(source_window.orderBy(xxhash64(lit(3), "doc_id")))
    fractional_rank = (rank - 0.5) / F.count("*").over(source_window)
    expected_df = docs.withColumn("part", fractional_rank).sort(
        "part", xxhash64(lit(3), "source")
    )
    assignments = rows(
        assign_shards(docs.repartition(5), 7, seed=3).select("shard", "slot", "doc_id")
    )
    assert [doc_id for *_, doc_id in assignments] == [
        row.doc_id for row in expected_df.collect()
    ]


def test_each_shard_matches_source_distribution(spark):
    assignments = rows(
        assign_shards(create_corpus_df(spark), 8).select("shard", "slot", "source")
    )
    assert_balanced_and_contiguous([row[:2] for row in assignments], 8)
    counts = Counter((shard, source) for shard, _, source in assignments)
    for source, total in Counter(SOURCES).items():
        assert all(abs(counts[shard, source] - total / 8) < 2 for shard in range(8))


def test_preserves_edge_case_rows_and_overwrites_existing_assignments(spark):
    data = [(*row, "s", "old", "old") for row in make_edge_case_rows()]
    schema_ddl = "doc_id long, text string, source string, shard string, slot string"
    docs = create_df(spark, data, schema_ddl)
    sharded_df = assign_shards(with_conflicting_columns(docs), 4)
    assert sharded_df.columns == with_conflicting_columns(docs).columns
    assert rows(sharded_df.select("doc_id", "text")) == rows(
        docs.select("doc_id", "text")
    )
    assert_balanced_and_contiguous(rows(sharded_df.select("shard", "slot")), 4)


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    assignments = rows(
        assign_shards(create_corpus_df(spark, ["a"] * count), 8).select("shard", "slot")
    )
    assert len(assignments) == count
    assert_balanced_and_contiguous(assignments, 8)


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_shards(
            assign_shards(create_corpus_df(spark), 2), str(tmp_path / "shards")
        )
    files = sorted((tmp_path / "shards" / "shard=0").glob("*.parquet"))
    slots = [
        slot
        for path in files
        for slot in pq.ParquetFile(path).read()["slot"].to_pylist()
    ]
    assert len(files) > 1 and slots == list(range(1524))


def test_query_assigns_every_document_without_python_udfs(spark, samples):
    layout_df = queries.shard_layout(spark, str(samples / "sf0.001"))
    assert rows(
        layout_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == sorted(
        (doc_id, len(text.encode()) + 1, crc32(text.encode()), "rows", None)
        for doc_id, text in read_sample_rows(
            samples / "sf0.001", "documents", "doc_id", "text"
        )
    )
    assert_balanced_and_contiguous(rows(layout_df, "shard", "slot"), 8)
    assert not any(
        name in get_final_plan(layout_df) for name in ("Python", "Pandas", "Arrow")
    )
