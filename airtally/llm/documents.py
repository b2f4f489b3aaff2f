"""Helpers for document join keys, filtering and batched text processing in Python."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtally.llm.sieves import build_key_filter, might_contain

# Small enough for the arrays derived from a text batch to fit in the CPU cache.
BATCH_BYTES = 1 << 17

TextTransform = Callable[[list[str]], Sequence[Sequence]]


def document_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Build a compact, non-null join key: a struct of ``doc_id`` and ``text_hash``."""
    text_hash = xxhash64(coalesce(text_col, lit("")))
    return struct(col(id_col).alias("doc_id"), text_hash.alias("text_hash"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit("")).alias("text")


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select the document ``key`` and non-null ``text``."""
    return docs.select(document_key().alias("key"), text_or_empty())


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``rejected`` on ``doc_id`` and ``text_hash``.

    ``rejected`` is read twice, so it should be cheap to read.
    """
    keys = rejected.select(struct("doc_id", "text_hash").alias("key")).alias("rejected")
    non_candidates, candidates = split_by_candidate_keys(docs, keys)
    join_condition = document_key("docs.doc_id", "docs.text") == col("rejected.key")
    return non_candidates.union(
        candidates.alias("docs").join(keys, join_condition, "left_anti")
    )


def split_by_candidate_keys(
    docs: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose key is definitely not in ``keys`` and candidate matches.

    The split requires no shuffle, so a downstream filter only has to shuffle the candidates' texts.
    """
    is_candidate = might_contain(document_key(), build_key_filter(keys))
    return docs.where(~is_candidate), docs.where(is_candidate)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Return the documents for up to ``max_examples`` ids in ``labels``, sampled by hash.

    The limit keeps the ids small enough to broadcast, which avoids shuffling any text.
    """
    ids = (
        labels.select("doc_id")
        .distinct()
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    return docs.select("doc_id", text_or_empty()).join(
        broadcast(ids), "doc_id", "left_semi"
    )


def map_texts(
    df: DataFrame, transform_factory: Callable[[], TextTransform], output_ddl: str
) -> DataFrame:
    """Replace ``text`` with the columns declared in ``output_ddl``.

    Each task calls ``transform_factory`` once. The resulting transform maps a list of texts to one
    sequence per output column.
    """
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        transform = transform_factory()
        for batch, texts in iter_text_batches(batches):
            columns = [*batch.drop_columns("text").columns, *transform(texts)]
            yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(transform_batches, schema)


def count_features(
    df: DataFrame,
    extract_features: Callable[[pa.RecordBatch, list[str]], Iterable[np.ndarray]],
    num_features: int,
) -> np.ndarray:
    """Count the occurrences of each feature index in ``[0, num_features)`` across ``df``.

    Each task pre-aggregates into a local array, so it shuffles at most ``num_features`` rows.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_features, np.int64)
        for batch, texts in iter_text_batches(batches):
            for feature_indices in extract_features(batch, texts):
                np.add.at(counts, feature_indices, 1)
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"feature": nonzero_indices, "count": counts[nonzero_indices]}
        )

    partial_counts = df.mapInArrow(count_partition, "feature bigint, count bigint")
    merged_counts = (
        partial_counts.groupBy("feature").agg(F.sum("count").alias("count")).toArrow()
    )
    totals = np.zeros(num_features, np.int64)
    totals[merged_counts["feature"].to_numpy()] = merged_counts["count"].to_numpy()
    return totals


def iter_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Yield small batches with their decoded texts, replacing invalid UTF-8 with U+FFFD."""
    for batch in slice_batches(batches, "text"):
        text_bytes = batch["text"].cast(pa.large_binary()).to_pylist()
        yield batch, [text.decode(errors="replace") for text in text_bytes]


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each holds at most ``max_bytes`` of ``column``, plus one row."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
            // max_bytes
        )
        _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, lengths)
