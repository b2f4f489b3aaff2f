"""Tests for importance resampling: sampling behaviour, edge cases and held-out accuracy."""

from collections import Counter
from math import inf, log

import pytest
from pyspark.sql.functions import avg, col, when

from airtally.llm import queries
from airtally.llm.importance import drop_low_quality, with_gumbel_rank, resample
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import rows

HIGH_QUALITY_DOCS = [(n, generate_text(n, 200)) for n in range(200, 260)]
# Synthetic, deliberately corrupted texts.
LOW_QUALITY_DOCS = [
    *((n, generate_text(n, 200).replace(" ", "$$$ ")) for n in range(300, 305)),
    *((n, f"{generate_text(n, 1)} " * 200) for n in range(305, 310)),
]


def test_predicts_held_out_labels(spark, samples):
    docs, labels = (
        queries.read_table(spark, str(samples / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    resampled_df = resample(
        docs, queries.quality_target(docs, labels.filter("doc_id % 3 > 0"))
    )
    held_out_df = resampled_df.join(labels.filter("doc_id % 3 = 0"), "doc_id")
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1


def test_sampling_is_proportional_to_weights(spark):
    is_high_weight = col("key") % 2 == 1
    keys_df = spark.range(40_000).toDF("key")
    ranked_df = with_gumbel_rank(
        keys_df.withColumn("log_weight", when(is_high_weight, log(3)).otherwise(0.0)), 7
    )
    draws = rows(ranked_df, "draw", "key")
    assert [draw for draw, _ in draws] == list(range(40_000))
    assert sum(key % 2 for _, key in draws[:2000]) / 2000 == pytest.approx(
        0.75, abs=0.03
    )


def test_sample_has_k_rows_and_depends_on_seed_not_partitioning(spark):
    docs = documents(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS)
    target = documents(spark, HIGH_QUALITY_DOCS)

    def collect_sample(df, seed):
        return rows(
            resample(df, target, k=25, seed=seed).filter("keep"), "draw", "doc_id"
        )

    baseline = collect_sample(docs, seed=1)
    assert len(baseline) == 25 and all(doc_id < 300 for _, doc_id in baseline)
    assert (
        collect_sample(docs.repartition(3), seed=1)
        == baseline
        != collect_sample(docs, seed=2)
    )


def test_weights_each_distinct_row_once_and_ranks_empty_texts_last(spark):
    docs = make_edge_case_rows() + HIGH_QUALITY_DOCS
    resampled_df = resample(documents(spark, docs), documents(spark, HIGH_QUALITY_DOCS))
    result = rows(resampled_df, "draw", "doc_id", "log_weight", "keep")
    assert [draw for draw, *_ in result] == list(range(len(set(docs))))
    assert [row[1:] for row in result[-3:]] == [(n, -inf, False) for n in range(3)]
    assert all(weight > -inf for _, _, weight, _ in result[:-3])


def test_filter_drops_low_quality_and_preserves_schema_duplicates_and_null_ids(spark):
    clean_rows = [
        *HIGH_QUALITY_DOCS,
        HIGH_QUALITY_DOCS[0],
        (None, generate_text(1, 50)),
        (7, "a"),
    ]
    docs = documents(
        spark,
        [*clean_rows, *LOW_QUALITY_DOCS, (None, LOW_QUALITY_DOCS[0][1]), (8, None)],
    )
    filtered_df = drop_low_quality(docs, documents(spark, HIGH_QUALITY_DOCS[:40]))
    assert filtered_df.dtypes == docs.dtypes
    assert Counter(rows(filtered_df.select("doc_id", "text"))) == Counter(clean_rows)


@pytest.mark.parametrize(
    "target", [HIGH_QUALITY_DOCS[:30], []], ids=["clean corpus", "no target"]
)
def test_keeps_all_documents_for_clean_corpus_or_empty_target(spark, target):
    assert (
        resample(documents(spark, HIGH_QUALITY_DOCS), documents(spark, target))
        .filter("keep")
        .count()
        == 60
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(resample(documents(spark, []), documents(spark, HIGH_QUALITY_DOCS))) == []
    )
