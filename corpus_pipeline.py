"""Corpus pipeline: quality and toxicity filtering, deduplication, decontamination and tokenization.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus
tables described in ``airtally.llm.queries``. Each stage processes the full output of the previous
one, and all but the last preserve their input columns.

Null and empty texts are dropped in the first stage, and duplicate rows in the third. Nulls in other
columns and extra columns of any name do not affect the result. Text is never truncated, ties are
broken by the smaller ``doc_id``, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from airtally.llm import byte_bpe
from airtally.llm.decontamination import drop_contaminated
from airtally.llm.importance import drop_low_quality
from airtally.llm.lexicon_learning import learn_lexicon
from airtally.llm.queries import ENCODING_RANKS, quality_target, read_table
from airtally.llm.simhash import drop_near_duplicates
from airtally.llm.toxicity import drop_toxic
from airtally.llm.vocabulary_files import tokenizer_path
from airtally.plans.staging import staged


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, targeting those labelled as high quality."""
    return drop_low_quality(
        docs, quality_target(docs, read_table(spark, sf_dir, "labels"))
    )


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the labelled documents."""
    return drop_toxic(docs, learn_lexicon(docs, read_table(spark, sf_dir, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per connected component of SimHash fingerprints within Hamming distance 2."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's five-word shingles."""
    benchmark_items = read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(
        docs, benchmark_items, shingle_words=5, min_containment=0.8
    )


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return ``doc_id``, ``n_tokens``, ``ids`` and the decoded ``text``."""
    ranks = byte_bpe.read_ranks(tokenizer_path(ENCODING_RANKS))
    # Materialize first: encoding and decoding in the same task would each hold a Python worker.
    encoded = staged(byte_bpe.encode(docs, ranks))
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        col("decoded").cast("string").alias("text"),
    )


STAGES = [
    ("quality", quality),
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
