"""Toxicity scores from a weighted lexicon, matched with an Aho-Corasick automaton."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from airtally.llm.documents import text_or_empty
from airtally.llm.folding import normalise_text

TOXIC_SCORE_THRESHOLD = 0.7
MAX_LEXICON_CHARACTERS = 1 << 22
# Harmless English phrases that contain an abusive word.
HARMLESS_PHRASES = (
    "clown fish",
    "dumb waiter",
    "garbage collection",
    "garbage collector",
    "guinea pig",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "soap scum",
    "trash bag",
    "trash can",
)

# Smoothing added to every word count, so one match in a short text does not inflate the density.
_PADDING_WORDS = 20


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, and the exception phrases in which they are ignored.

    A term is a word or a phrase. A trailing ``*`` is a wildcard for any suffix of its last word.
    ``threshold`` is the weight per word at which a text scores ``TOXIC_SCORE_THRESHOLD``.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = HARMLESS_PHRASES
    threshold: float = 0.005

    def __post_init__(self) -> None:
        if self.threshold <= 0 or any(weight < 0 for weight in self.weights.values()):
            raise ValueError(
                "the threshold must be positive, and no weight may be negative"
            )
        if sum(map(len, [*self.weights, *self.exceptions])) > MAX_LEXICON_CHARACTERS:
            raise ValueError(
                f"a lexicon may hold at most {MAX_LEXICON_CHARACTERS} characters"
            )


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``doc_id``, ``density`` (matched weight per word) and ``score`` for every row.

    Text and terms are both normalised, so ``1d10t`` matches ``idiot``. Terms match at word
    boundaries, and matches nested in a longer match or an exception phrase are ignored. The score
    increases with the density from 0 towards 1. No shuffle is needed.

    Null and empty texts score 0, as does every text if the lexicon is empty. Null ids and duplicate
    rows are kept, other columns are ignored, and empty input returns no rows.
    """
    densities = docs.select(
        "doc_id", _term_density(docs.sparkSession, lexicon).alias("density")
    )
    return densities.withColumn("score", _score(col("density"), lexicon))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, score_threshold: float = TOXIC_SCORE_THRESHOLD
) -> DataFrame:
    """Return the rows with toxicity below ``score_threshold``, keeping all columns and duplicates."""
    return docs.filter(
        _score(_term_density(docs.sparkSession, lexicon), lexicon) < score_threshold
    )


def _score(density: Column, lexicon: Lexicon) -> Column:
    return density / (
        density
        + lexicon.threshold * (1 - TOXIC_SCORE_THRESHOLD) / TOXIC_SCORE_THRESHOLD
    )


def _term_density(spark: SparkSession, lexicon: Lexicon) -> Column:
    terms_by_weight = sorted(lexicon.weights.items(), key=lambda entry: entry[1])
    entries = [*terms_by_weight, *((phrase, 0.0) for phrase in lexicon.exceptions)]
    broadcast_patterns = spark.sparkContext.broadcast(
        {
            f" {normalise_text(term)}{'' if term.endswith('*') else ' '}": weight
            for term, weight in entries
            if normalise_text(term)
        }
    )

    @arrow_udf("double")
    def density_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute_density = _build_matcher(broadcast_patterns.value)
        for texts in batches:
            decoded = (text.as_py().decode(errors="replace") for text in texts)
            yield pa.array([compute_density(text) for text in decoded], pa.float64())

    return density_udf(text_or_empty().cast("binary"))


def _build_matcher(patterns: Mapping[str, float]) -> Callable[[str], float]:
    if not patterns:
        return lambda _: 0.0
    automaton = ahocorasick.Automaton()
    for pattern, weight in patterns.items():
        automaton.add_word(pattern, (len(pattern), weight))
    automaton.make_automaton()

    def compute_density(text: str) -> float:
        padded_text = f" {normalise_text(text)} "
        raw_matches = automaton.iter(padded_text)
        # Sort by start offset, longest first, so nested matches follow the ones that contain them.
        matches = sorted(
            (end - length, -end, weight) for end, (length, weight) in raw_matches
        )
        total_weight, max_end = 0.0, 0
        for _, negated_end, weight in matches:
            if -negated_end > max_end:
                total_weight = total_weight + weight
                max_end = -negated_end
        return total_weight / (padded_text.count(" ") - 1 + _PADDING_WORDS)

    return compute_density
