"""Queries that run each operator with its production settings on a directory of corpus tables.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url) and ``embeddings`` (vec_id,
embedding), each stored as ``NAME.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)
from pyspark.sql.types import StructType

from airtally.llm import byte_bpe
from airtally.llm.decontamination import find_contamination
from airtally.llm.documents import labelled_sample, text_or_empty
from airtally.llm.importance import resample
from airtally.llm.language import fit_language_model, identify_languages
from airtally.llm.lexicon_learning import learn_lexicon
from airtally.llm.sharding import assign_shards
from airtally.llm.simhash import near_duplicate_groups
from airtally.llm.token_counts import count_tokens
from airtally.llm.top_k import quantize, top_inner_products
from airtally.llm.toxicity import TOXIC_SCORE_THRESHOLD, score_toxicity
from airtally.llm.url_filter import classify_urls
from airtally.llm.vocabulary_files import tokenizer_path
from airtally.plans.staging import create_local_df, new_scratch_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 1024
MAX_TARGET_EXAMPLES = 20_000
# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_target(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_TARGET_EXAMPLES
) -> DataFrame:
    """Sample up to ``max_examples`` documents labelled high quality as the resampling target."""
    return labelled_sample(docs, labels.filter(col("quality") == 1), max_examples)


def token_counts(
    spark: SparkSession, data_dir: str, cache_path: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length.

    If ``cache_path`` is not given, an empty cache in the shared scratch directory is used.
    """
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(COUNTING_TOKENIZER),
        cache_path or new_scratch_path(spark, "token-counts"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    groups = near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    return groups.select("doc_id", fingerprint, "component_id")


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether quality resampling selects it."""
    docs = read_table(spark, data_dir, "documents")
    target = quality_target(docs, read_table(spark, data_dir, "labels"))
    return resample(docs, target).select("doc_id", "keep", "log_weight", "draw")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contaminated documents with each matching benchmark item and its overlap."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).drop("text_hash")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five inner-product matches for each embedding whose id is a multiple of 50."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page using ``URL_RULES``. Pages that match no rule are allowed."""
    schema = StructType.fromDDL("host string, path string, verdict string")
    return classify_urls(
        read_table(spark, data_dir, "pages"), create_local_df(spark, URL_RULES, schema)
    )


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    ranks = byte_bpe.read_ranks(tokenizer_path(ENCODING_RANKS))
    encoded = byte_bpe.encode(read_table(spark, data_dir, "documents"), ranks)
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum and position in eight shards balanced by row count."""
    content = text_or_empty().cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (length(content).cast("bigint") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    balance_by = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(docs, shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        balance_by,
        "shard",
        "slot",
        grown_shard,
        "source",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained with one of four folds held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from two of three label folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    lexicon = learn_lexicon(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXIC_SCORE_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(docs, lexicon)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
