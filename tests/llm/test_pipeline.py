"""Tests for the cleaning pipeline on a synthetic corpus with known bad documents for each filter."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from airtally.llm.decontamination import find_contamination
from airtally.plans.staging import staged
from tests.llm.corpus import documents, generate_text
from tests.support import get_final_plan, rows

BENCHMARK_ITEM = generate_text(9000, 30)
CLEAN_DOCS = [(n, generate_text(n, 150)) for n in range(200)]
CLEAN_DOCS += [(200, generate_text(200, 80_000)), (None, generate_text(201, 90))]
LOW_QUALITY_DOCS = [
    (n, generate_text(n, 150).replace(" ", " | ")) for n in range(300, 330)
] + [(330, None), (331, "")]
TOXIC_DOCS = [
    (n, f"{generate_text(n, 70)} zwax {generate_text(n + 50, 70)} ZW4X")
    for n in range(400, 425)
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (500, CLEAN_DOCS[1][1]),
    (501, f"{CLEAN_DOCS[200][1]} end"),
]
CONTAMINATED_DOCS = [
    (600, f"{generate_text(600, 2000)} {BENCHMARK_ITEM} {generate_text(601, 2000)}")
]


def write_tables(data_dir, labels=(), items=()):
    tables = {
        "documents": ([], {"doc_id": pa.int64(), "text": pa.string()}),
        "labels": (
            labels,
            {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
        ),
        "benchmark": (items, {"item_id": pa.int64(), "text": pa.string()}),
    }
    for name, (data, columns) in tables.items():
        records = [dict(zip(columns, row, strict=True)) for row in data]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_documents_and_output_round_trips(spark, tmp_path):
    labelled_groups = (
        (CLEAN_DOCS[:150], 1, 0),
        (LOW_QUALITY_DOCS[:10], 0, 0),
        (TOXIC_DOCS[:20], 1, 1),
        (CONTAMINATED_DOCS, None, None),
    )
    labels = [
        (doc_id, *label) for docs, *label in labelled_groups for doc_id, _ in docs
    ]
    data_dir = write_tables(tmp_path, labels, [(0, BENCHMARK_ITEM)])

    dropped_by_stage = [LOW_QUALITY_DOCS, TOXIC_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS]
    docs = documents(spark, sum(dropped_by_stage, CLEAN_DOCS))
    *filter_stages, (_, encoding_stage) = corpus_pipeline.STAGES
    for stage_number, (name, stage) in enumerate(filter_stages, start=1):
        docs = staged(stage(spark, docs, data_dir))
        expected_df = documents(spark, sum(dropped_by_stage[stage_number:], CLEAN_DOCS))
        assert docs.dtypes == expected_df.dtypes
        assert rows(docs.select("doc_id")) == rows(expected_df.select("doc_id")), name
    assert rows(encoding_stage(spark, docs, data_dir), "doc_id", "text") == CLEAN_DOCS


def test_empty_input_returns_empty_output(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(tmp_path))
    assert result.columns == ["doc_id", "n_tokens", "ids", "text"] and result.isEmpty()


def test_final_stages_use_one_python_worker_per_task(spark, tmp_path):
    data_dir = write_tables(tmp_path, items=[(0, BENCHMARK_ITEM)])
    docs = documents(spark, CONTAMINATED_DOCS)
    matches_df = find_contamination(
        docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
    for result in (matches_df, corpus_pipeline.encoding(spark, docs, data_dir)):
        assert get_final_plan(result).count("MapInArrow") == 1
