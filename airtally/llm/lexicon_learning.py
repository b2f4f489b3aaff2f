"""Learn a toxicity lexicon, its weights and its threshold from labelled documents."""

from collections.abc import Sequence
from dataclasses import replace
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    desc,
    explode,
    left,
    lit,
    struct,
    when,
)

from airtally.llm.documents import select_keyed_text, labelled_sample, map_texts
from airtally.llm.folding import normalise_text
from airtally.llm.text import mix64, hash_shingles, tokenize
from airtally.llm.toxicity import HARMLESS_PHRASES, Lexicon, score_toxicity
from airtally.plans.staging import staged

# Lift (toxic-to-clean frequency ratio) a term needs to enter the lexicon, and to get weight 1.
MIN_LIFT, FULL_LIFT = 20, 100

_STEM_LENGTHS = range(3, 9)
_MAX_WORD_LENGTH = 64
_NUM_MINHASHES = 3


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_terms: int = 5_000,
    exceptions: Sequence[str] = HARMLESS_PHRASES,
) -> Lexicon:
    """Fit a lexicon on at most ``max_examples`` documents per label.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0); other values, including null, are ignored.
    Words and stems are selected if they are far more likely in toxic text and the difference is
    significant after correcting for multiple comparisons. Only the top ``max_terms`` candidates are
    considered. Near-duplicates count as one example, so their shared vocabulary is not mistaken for
    toxic terms. The threshold minimises the number of misclassified examples. The lexicon is empty
    if either label has no examples.
    """
    toxic_docs, clean_docs = (
        _deduplicate_by_minhash(
            labelled_sample(docs, labels.filter(col("toxic") == label), max_examples)
        )
        for label in (1, 0)
    )
    word_counts = staged(
        _word_counts(toxic_docs, "toxic")
        .join(_word_counts(clean_docs, "clean"), "word", "full")
        .fillna(0)
    )
    totals = word_counts.agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    ).first()
    if not (totals.toxic and totals.clean):
        return Lexicon({}, exceptions)

    term_counts = staged(_term_counts(word_counts))
    min_llr = log(term_counts.count() + 1)
    toxic_share = totals.toxic / (totals.toxic + totals.clean)
    candidates = (
        term_counts.filter(_lift(col("toxic"), col("clean"), toxic_share) >= MIN_LIFT)
        .orderBy(
            desc(col("toxic") / (col("clean") + 0.5)), desc(F.length("term")), "term"
        )
        .take(max_terms)
    )
    lexicon = Lexicon(_select_terms(candidates, toxic_share, min_llr), exceptions)
    densities = [
        score_toxicity(examples, lexicon).toArrow()["density"].to_numpy()
        for examples in (toxic_docs, clean_docs)
    ]
    return replace(lexicon, threshold=_best_threshold(*densities) or lexicon.threshold)


def _deduplicate_by_minhash(examples: DataFrame) -> DataFrame:
    """Remove near-duplicates, keeping one example per group for each MinHash value in turn."""
    signature_cols = [f"signature_{i}" for i in range(_NUM_MINHASHES)]

    def compute_signatures(texts: list[str]) -> list[np.ndarray]:
        tokens = tokenize(texts)
        shingle_starts, hashes = hash_shingles(tokens, 5)
        min_hashes = np.full((_NUM_MINHASHES, len(texts)), -1).view(np.uint64)
        for row in min_hashes:
            hashes = mix64(hashes)
            np.minimum.at(row, tokens.owner[shingle_starts], hashes)
        return list(min_hashes.view(np.int64))

    texts = staged(select_keyed_text(examples).distinct())
    signatures = map_texts(
        texts,
        lambda: compute_signatures,
        ", ".join(f"{name} bigint" for name in signature_cols),
    )
    for name in signature_cols:
        # Texts shorter than a shingle have no signature, so fall back to the text hash.
        dedup_key = when(col(name) != -1, col(name)).otherwise(col("key.text_hash"))
        signatures = (
            signatures.groupBy(dedup_key)
            .agg(F.min(struct("*")).alias("first"))
            .select("first.*")
        )
    return texts.join(staged(signatures.select("key")), "key", "left_semi").select(
        "key.doc_id", "text"
    )


def _word_counts(examples: DataFrame, count_col: str) -> DataFrame:
    """Compute the document frequency of each normalised word."""

    def extract_words(texts: list[str]) -> list[list[list[str]]]:
        return [[list(set(normalise_text(text).split()) - {"#"}) for text in texts]]

    return (
        map_texts(examples.select("text"), lambda: extract_words, "words array<string>")
        .select(explode("words").alias("word"))
        .filter(F.length("word") <= _MAX_WORD_LENGTH)
        .groupBy("word")
        .agg(count("*").alias(count_col))
    )


def _term_counts(word_counts: DataFrame) -> DataFrame:
    """Count stems and whole words (marked by a trailing space), dropping terms too rare to test."""
    whole_word = concat("word", lit(" "))
    terms = array_distinct(
        array(whole_word, *(left(whole_word, lit(n)) for n in _STEM_LENGTHS))
    )
    return (
        word_counts.select(explode(terms).alias("term"), "toxic", "clean")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(col("toxic") + col("clean") >= 3)
    )


def _select_terms(
    candidates: list[Row], toxic_share: float, min_llr: float
) -> dict[str, float]:
    """Greedily select and weight terms from ``candidates``, which are sorted by descending lift.

    A stem must still qualify after subtracting the counts of the selected terms that it covers.
    """
    selected_counts: dict[str, tuple[int, int]] = {}
    weights = {}
    for term, toxic_count, clean_count in candidates:
        if any(term[:length] in selected_counts for length in _STEM_LENGTHS):
            continue
        for selected_term, (selected_toxic, selected_clean) in selected_counts.items():
            if selected_term.startswith(term):
                toxic_count = toxic_count - selected_toxic
                clean_count = clean_count - selected_clean
        lift = _lift(toxic_count, clean_count, toxic_share)
        if (
            lift >= MIN_LIFT
            and _log_likelihood_ratio(toxic_count, clean_count, toxic_share) >= min_llr
        ):
            selected_counts[term] = toxic_count, clean_count
            lexicon_entry = term.rstrip() if term.endswith(" ") else f"{term}*"
            weights[lexicon_entry] = min(log(lift, FULL_LIFT), 1.0)
    return weights


def _lift(
    toxic_count: Column | int, clean_count: Column | int, toxic_share: float
) -> Column | float:
    return (toxic_count / toxic_share) / ((clean_count + 0.5) / (1 - toxic_share))


def _log_likelihood_ratio(
    toxic_count: int, clean_count: int, toxic_share: float
) -> float:
    """Return the log-likelihood ratio against the null hypothesis of equal rates in both labels."""
    observed = ((toxic_count, toxic_share), (clean_count, 1 - toxic_share))
    return sum(
        n * log(n / (toxic_count + clean_count) / share) for n, share in observed if n
    )


def _best_threshold(
    toxic_densities: np.ndarray, clean_densities: np.ndarray
) -> float | None:
    """Return the midpoint between adjacent densities that misclassifies the fewest examples."""
    values = np.unique(np.concatenate([[0], toxic_densities, clean_densities]))
    thresholds = (values[1:] + values[:-1]) / 2
    errors = np.searchsorted(np.sort(toxic_densities), thresholds) - np.searchsorted(
        np.sort(clean_densities), thresholds
    )
    return float(thresholds[errors.argmin()]) if len(thresholds) else None
