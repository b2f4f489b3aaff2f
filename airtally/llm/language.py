"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from airtally.llm.documents import count_features, map_texts, text_or_empty
from airtally.llm.text import LETTER, characters, find_text_indices

UNDETERMINED = "und"
MAX_MODEL_BYTES = 64 << 20

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: a log prior and per-bucket log probabilities for each language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    longest_ngram: int
    bucket_bits: int


def fit_language_model(
    examples: DataFrame,
    longest_ngram: int = 3,
    bucket_bits: int = 16,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns of ``examples``, including duplicate rows.

    Rows with a null ``lang`` are ignored. Raises ``ValueError`` if the model would exceed
    ``MAX_MODEL_BYTES``, which allows 256 languages by default. Empty input produces a model with no
    languages.
    """
    num_buckets = 1 << bucket_bits
    max_languages = MAX_MODEL_BYTES // (4 * num_buckets)
    labelled = examples.filter(isnotnull("lang")).select("lang", text_or_empty())
    class_sizes = dict(sorted(labelled.groupBy("lang").count().take(max_languages + 1)))
    if len(class_sizes) > max_languages:
        raise ValueError(
            f"a model with {num_buckets} buckets holds at most {max_languages} languages"
        )
    offsets = {language: i * num_buckets for i, language in enumerate(class_sizes)}

    def extract_features(
        batch: pa.RecordBatch, texts: list[str]
    ) -> Iterator[np.ndarray]:
        text_offsets = np.array(
            [offsets[language] for language in batch["lang"].to_pylist()]
        )
        for text_indices, buckets in _hash_ngrams(texts, longest_ngram, bucket_bits):
            yield text_offsets[text_indices] + buckets

    counts = (
        count_features(
            labelled, extract_features, len(class_sizes) * num_buckets
        ).reshape(-1, num_buckets)
        + smoothing
    )
    doc_counts = np.array(list(class_sizes.values()), float)
    return LanguageModel(
        list(class_sizes),
        np.log(doc_counts / doc_counts.sum()),
        np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32),
        longest_ngram,
        bucket_bits,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (the posterior probability) for every row.

    The log probability matrix is broadcast, and each batch is scored as a sparse matrix of n-gram
    counts without a shuffle. Ties go to the language that sorts first. Texts that are null or have
    no letters are labelled ``und`` with score 0, as are all texts if the model has no languages.
    Null ids and duplicate rows are preserved, other columns are ignored, and empty input returns no
    rows.
    """
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    languages = np.array(model.languages, object)
    log_priors = model.log_priors
    longest_ngram = model.longest_ngram
    bucket_bits = model.bucket_bits

    def predict(texts: list[str]) -> list[np.ndarray]:
        if not len(languages):
            return [np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))]
        log_joint = np.tile(log_priors[:, None], len(texts))
        has_letter = np.zeros(len(texts), bool)
        for text_indices, buckets in _hash_ngrams(texts, longest_ngram, bucket_bits):
            entries, counts = np.unique(
                text_indices << bucket_bits | buckets, return_counts=True
            )
            rows = entries >> bucket_bits
            columns = entries & ((1 << bucket_bits) - 1)
            has_letter[rows] = True
            for class_scores, log_probs in zip(
                log_joint, broadcast_log_probs.value, strict=True
            ):
                class_scores += np.bincount(
                    rows, counts * log_probs[columns], len(texts)
                )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        predictions = languages[log_joint.argmax(axis=0)]
        return [np.where(has_letter, predictions, UNDETERMINED), posterior * has_letter]

    texts = docs.select("doc_id", text_or_empty())
    return map_texts(texts, lambda: predict, "lang_pred string, score double")


def _hash_ngrams(
    texts: list[str], longest_ngram: int, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and hash bucket of every n-gram, one chunk of characters at a time.

    Each n-gram comes from a single run of letters, case-folded and padded with a blank at each end.
    """
    for offset, code_points, char_classes in characters(texts):
        is_letter = np.concatenate([[False], (char_classes & LETTER) != 0])
        code_points = np.concatenate(
            [code_points[:1], code_points]
        ) * is_letter + np.uint32(1)
        text_indices = find_text_indices(
            texts, np.arange(offset - 1, offset + len(char_classes))
        )
        hashes, ngrams = np.zeros_like(code_points), []
        for length in range(1, min(longest_ngram, len(code_points)) + 1):
            count = len(code_points) - length + 1
            hashes = (hashes[:count] + code_points[length - 1 :]) * _HASH_MULTIPLIER
            if length <= 2:
                in_word = is_letter[:count] | is_letter[length - 1 :]
            else:
                in_word = np.all(
                    [is_letter[n : n + count] for n in range(1, length - 1)], axis=0
                )
            ngrams.append(
                (
                    text_indices[length - 1 :][in_word],
                    hashes[in_word] >> (32 - bucket_bits),
                )
            )
        yield tuple(map(np.concatenate, zip(*ngrams, strict=True)))
