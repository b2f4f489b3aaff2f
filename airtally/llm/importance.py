"""Quality selection by importance resampling with hashed n-gram models.

See Xie, Santurkar, Ma and Liang, "Data selection for language models via importance resampling",
2023.
"""

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    log,
    shiftrightunsigned,
    when,
    xxhash64,
)

from airtally.llm.documents import (
    count_features,
    select_keyed_text,
    map_texts,
    text_or_empty,
    exclude_documents,
)
from airtally.llm.ranking import choose_bucket_count, with_rank
from airtally.llm.text import SYMBOL, mix64, hash_shingles, tokenize
from airtally.plans.staging import staged

BUCKETS = 1 << 14
# Feature count of a 128-token passage, the reference length for comparing documents.
PASSAGE_FEATURES = 384
TOLERANCE = 0.3

_REPEAT_TOKEN = np.uint64(1 << 16)
_NEUTRAL_FEATURES = 24


def resample(
    docs: DataFrame,
    target: DataFrame,
    k: int | None = None,
    seed: int = 0,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Sample ``k`` documents without replacement to approximate the ``target`` distribution.

    Returns ``doc_id``, ``text_hash``, ``log_weight``, ``draw`` (the 0-based sampling order) and
    ``keep``. Adding Gumbel noise to the log weights and taking the top ``k`` is equivalent to
    sequential weighted sampling. The noise is a hash of the document and ``seed``, so it is
    deterministic across partitionings and task retries.

    ``k`` defaults to the number of documents whose features are on average at most ``tolerance``
    nats less likely under ``target`` than under ``docs``. With this default, nothing is dropped
    from a clean corpus, and a short text is not rejected for a few unusual tokens.

    Texts with no tokens, including nulls, have weight 0 and are sampled last. Rows are deduplicated
    by id and text; ids may be null. If ``target`` is empty, all other texts have equal weight.
    Other columns are ignored, and empty input returns no rows.
    """
    weights = staged(importance_weights(docs, target).distinct())
    if k is None:
        margin = tolerance * (col("features") + _NEUTRAL_FEATURES)
        k = weights.filter(
            (col("features") > 0) & (col("log_ratio") >= -margin)
        ).count()
    return with_gumbel_rank(weights, seed).select(
        "key.*", "log_weight", "draw", (col("draw") < k).alias("keep")
    )


def drop_low_quality(
    docs: DataFrame, target: DataFrame, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Return the rows selected by ``resample``, preserving all columns and duplicate rows."""
    return exclude_documents(
        docs, staged(resample(docs, target, k, seed).filter(~col("keep")))
    )


def importance_weights(
    docs: DataFrame, target: DataFrame, num_buckets: int = BUCKETS
) -> DataFrame:
    """Return each row's ``key``, number of ``features``, ``log_ratio`` and ``log_weight``.

    Fits two bag-of-n-grams models, one on all of ``target`` and one on all of ``docs``.
    ``log_ratio`` is their log-likelihood ratio for the whole text. ``log_weight`` is the same ratio
    averaged per passage, so that length alone does not determine the ranking.
    """
    target_counts = _bucket_counts(target, num_buckets)
    raw_counts = _bucket_counts(docs, num_buckets)
    # Scale to the target's size so that add-one smoothing gives uninformative buckets a ratio of 1.
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios = docs.sparkSession.sparkContext.broadcast(
        np.log((target_counts + 1) / (expected_counts + 1))
    )

    def score_texts(texts: list[str]) -> list[np.ndarray]:
        text_indices, buckets = _extract_features(texts, num_buckets)
        log_ratio = np.bincount(text_indices, log_ratios.value[buckets], len(texts))
        return [
            np.bincount(text_indices, minlength=len(texts)),
            log_ratio.astype(float),
        ]

    scored = map_texts(
        select_keyed_text(docs),
        lambda: score_texts,
        "features bigint, log_ratio double",
    )
    num_passages = greatest(col("features") / PASSAGE_FEATURES, lit(1))
    log_weight = when(col("features") > 0, col("log_ratio") / num_passages).otherwise(
        -np.inf
    )
    return scored.withColumn("log_weight", log_weight)


def with_gumbel_rank(weights: DataFrame, seed: int) -> DataFrame:
    """Add ``draw``: the exact rank of each distinct ``key`` by ``log_weight`` plus Gumbel noise."""
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "key"), 12) + 0.5) / 2.0**52
    perturbed = weights.withColumn("arrival", log(-log(uniform)) - col("log_weight"))
    # The approximate quantiles only balance the workload; they do not affect the ranks.
    num_buckets = choose_bucket_count(weights)
    quantiles = perturbed.approxQuantile(
        "arrival", [n / num_buckets for n in range(1, num_buckets)], 0.5 / num_buckets
    )
    splits = sorted({-np.inf, 0.0, np.inf, *quantiles})
    bucketed = Bucketizer(
        splits=splits, inputCol="arrival", outputCol="cell"
    ).transform(perturbed)
    ranked = with_rank(bucketed, ["arrival", "key"], col("cell").cast("int"))
    return ranked.select(*weights.columns, col("rank").alias("draw"))


def _bucket_counts(docs: DataFrame, num_buckets: int) -> np.ndarray:
    texts = docs.select(text_or_empty())
    return count_features(
        texts, lambda _, batch: [_extract_features(batch, num_buckets)[1]], num_buckets
    )


def _extract_features(
    texts: list[str], num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every token unigram, token bigram and shape bigram.

    A word that repeats the previous word is replaced with a special token. Otherwise, a
    bag-of-n-grams model could not distinguish such repetition from normal prose.
    """
    tokens = tokenize(texts, symbols=True)
    word_indices = np.flatnonzero((tokens.shape & np.uint64(SYMBOL)) == 0)
    text_indices = tokens.owner[word_indices]
    hashes = tokens.hashes[word_indices]
    repeat_indices = word_indices[1:][
        (hashes[1:] == hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
    ]
    tokens.hashes[repeat_indices] = tokens.shape[repeat_indices] = _REPEAT_TOKEN

    bigram_starts, bigrams = hash_shingles(tokens, 2)
    _, shape_bigrams = hash_shingles(tokens._replace(hashes=tokens.shape), 2)
    features = mix64(np.concatenate([tokens.hashes, bigrams, shape_bigrams]))
    buckets = (features >> np.uint64(32)).view(np.int64) * num_buckets >> 32
    return (
        np.concatenate([tokens.owner, np.tile(tokens.owner[bigram_starts], 2)]),
        buckets,
    )
