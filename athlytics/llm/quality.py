"""Document quality filtering on text statistics: two fixed rules, then boosted trees trained on labelled examples.

Statistics and scores are computed in a single vectorised pass over each full text. Scoring requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from athlytics.llm.arrays import (
    first_occurrence_indices,
    to_byte_buffer,
    map_texts,
    factorize,
    lengths_to_offsets,
    range_sums,
    records,
    translate,
)
from athlytics.llm.boosted_trees import BoostingConfig, Forest, fit_forest
from athlytics.llm.frames import bounded_sample, temp_column_name
from athlytics.llm.words import TokenizedTexts, factorize_rows, split_words

MAX_EXAMPLES = 20_000
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_NGRAM_SIZE = 5

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
# Each character is counted under the first predicate it matches.
CHARACTER_PREDICATES = {
    "n_spaces": lambda char: char in WHITE_SPACE,
    "n_symbols": lambda char: char in SYMBOLS,
    "n_capitals": str.isupper,
    "n_other_letters": str.isalpha,
    "n_digits": str.isdigit,
    "n_marks": bool,
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_doubled_words",
    "n_commonest_word",
    *CHARACTER_PREDICATES,
)
# Each feature is (numerator statistic, optional denominator statistic, monotonic constraint on the score).
FEATURES = (
    ("n_words", None, 1),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_distinct_words", "n_words", 1),
    ("n_repeat_words", "n_words", -1),
    ("n_doubled_words", "n_words", -1),
    ("n_commonest_word", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_symbols", "word_chars", -1),
    ("n_capitals", "word_chars", 0),
    ("n_other_letters", "word_chars", 1),
    ("n_digits", "word_chars", -1),
    ("n_marks", "word_chars", 0),
)


@dataclass(frozen=True)
class QualityModel:
    """Quality classifier that scores each row independently, on its full text.

    Duplicate rows get the same result, and IDs may be null. Null or empty text has no words and fails the fixed
    rules. Empty input produces no rows.
    """

    forest: Forest
    min_score: float = 0.5

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        config: BoostingConfig = BoostingConfig(),
    ) -> QualityModel:
        """Train on a hash-based sample of at most `max_examples` rows of `labels` (`doc_id`, `quality` 0 or 1).

        Null labels and labels with no matching document are ignored. Unless both classes are present, the trees
        reject nothing.
        """
        valid_labels = labels.select(
            "doc_id", (F.col("quality").cast("int") > 0).alias("is_good")
        ).dropna()
        sampled_labels = F.broadcast(
            bounded_sample(valid_labels, "doc_id", max_examples).distinct()
        )
        labelled_stats = (
            docs.select("doc_id", "text")
            .join(sampled_labels, "doc_id")
            .withColumn("text", text_statistics())
        )
        examples = labelled_stats.groupBy("doc_id", "is_good").agg(
            F.min("text").alias("statistics")
        )
        table = examples.select("doc_id", "is_good", "statistics.*").toArrow()
        table = table.sort_by([("doc_id", "ascending"), ("is_good", "ascending")])
        features = _build_features(
            {name: table[name].to_numpy() for name in STATISTICS}
        )
        monotonic_constraints = [constraint for *_, constraint in FEATURES]
        return cls(
            fit_forest(
                features, table["is_good"].to_numpy(), monotonic_constraints, config
            )
        )

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, the `STATISTICS`, the model `score`, `base_failed` (failed a fixed rule) and `kept`."""
        scored_docs = docs.select("doc_id", self._assessment().alias("assessment"))
        fails_rules, is_kept = self._verdicts(F.col("assessment"))
        return scored_docs.select(
            "doc_id",
            "assessment.*",
            fails_rules.alias("base_failed"),
            is_kept.alias("kept"),
        )

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows that `judge` marks as `kept`, preserving all input columns."""
        assessment_col = temp_column_name("assessment")
        _, is_kept = self._verdicts(F.col(assessment_col))
        return (
            docs.withColumn(assessment_col, self._assessment())
            .filter(is_kept)
            .drop(assessment_col)
        )

    def _assessment(self) -> Column:
        forest = self.forest

        def score_batch(texts: pa.Array) -> pa.Array:
            statistics = compute_statistics(texts)
            return records(
                **statistics, score=forest.probability(_build_features(statistics))
            )

        return map_texts("text", score_batch, _statistics_schema() + ", score double")

    def _verdicts(self, assessment: Column) -> tuple[Column, Column]:
        n_words = assessment["n_words"]
        fails_rules = (n_words < MIN_WORDS) | (
            100 * assessment["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
        )
        return fails_rules, ~fails_rules & (assessment["score"] >= self.min_score)


def text_statistics(text: Column | str = "text") -> Column:
    """Return a struct column with the `STATISTICS` of each text."""
    return map_texts(
        text, lambda texts: records(**compute_statistics(texts)), _statistics_schema()
    )


def compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    counts = (
        _character_counts(texts)
        | _word_counts(split_words(texts))
        | _line_counts(texts)
    )
    return {name: counts[name] for name in STATISTICS}


def _statistics_schema() -> str:
    return ", ".join(f"{name} bigint" for name in STATISTICS)


def _build_features(statistics: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            statistics[numerator] / np.maximum(statistics.get(denominator, 1), 1)
            for numerator, denominator, _ in FEATURES
        ]
    )


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    def classify_char(char: str) -> int:
        return next(
            class_id
            for class_id, predicate in enumerate(CHARACTER_PREDICATES.values())
            if predicate(char)
        )

    lengths = pc.utf8_length(texts).to_numpy()
    n_classes = len(CHARACTER_PREDICATES)
    bin_ids = np.repeat(n_classes * np.arange(len(texts)), lengths) + translate(
        to_byte_buffer(texts)[0], classify_char, np.uint8
    )
    counts = dict(
        zip(
            CHARACTER_PREDICATES,
            np.bincount(bin_ids, minlength=n_classes * len(texts))
            .reshape(-1, n_classes)
            .T,
        )
    )
    return counts | {"word_chars": lengths - counts["n_spaces"]}


def _word_counts(words: TokenizedTexts) -> dict[str, np.ndarray]:
    """Compute word statistics for each text.

    A repeat word is part of an n-gram that occurs more than once in its text. A doubled word equals the previous word.
    """
    offsets = lengths_to_offsets(words.counts)
    text_ids = np.repeat(np.arange(len(words.counts)), words.counts)
    ngrams = words.windows(REPEAT_NGRAM_SIZE)
    ngram_ids = factorize_rows([ngrams.texts, *ngrams.columns])
    in_repeated_ngram = np.zeros(len(text_ids), bool)
    in_repeated_ngram[
        ngrams.starts[np.bincount(ngram_ids)[ngram_ids] > 1, None]
        + np.arange(REPEAT_NGRAM_SIZE)
    ] = True

    text_word_keys = text_ids * len(words.vocabulary) + words.ids
    distinct_keys, frequencies = np.unique(text_word_keys, return_counts=True)
    key_text_ids = distinct_keys // len(words.vocabulary)
    max_frequencies = np.zeros_like(words.counts)
    np.maximum.at(max_frequencies, key_text_ids, frequencies)
    return {
        "n_words": words.counts,
        "n_repeat_words": range_sums(in_repeated_ngram, offsets),
        "n_distinct_words": np.bincount(key_text_ids, minlength=len(max_frequencies)),
        "n_doubled_words": range_sums(
            np.diff(text_word_keys, prepend=-1) == 0, offsets
        ),
        "n_commonest_word": max_frequencies,
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Count the non-blank lines of each text, and how many of them duplicate an earlier line in that text."""
    lines = pc.split_pattern(texts, "\n")
    line_ids, distinct_lines = factorize(lines.values)
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(distinct_lines)).to_numpy() > 0
    )[line_ids]
    text_ids = lines.value_parent_indices().to_numpy()[has_word]
    distinct_line_text_ids = text_ids[
        first_occurrence_indices(factorize_rows([text_ids, line_ids[has_word]]))
    ]
    n_lines = np.bincount(text_ids, minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - np.bincount(distinct_line_text_ids, minlength=len(texts)),
    }
