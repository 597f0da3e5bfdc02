"""Document quality filtering using two heuristic rules and boosted trees over full-text statistics."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worthline.llm.arrays import GOLDEN_GAMMA, Spans, Texts, run_starts, window_hashes
from worthline.llm.boosting import BoostingParams, Forest, fit_forest
from worthline.llm.frames import (
    with_computed_columns,
    as_text,
    sample_labelled_documents,
)

SYMBOLS = b"#*$%&|<>"

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_short_words",
    "n_capitals",
    "n_digits",
    "n_exclamations",
    "n_full_stops",
)

# Model features as (numerator, denominator) counts. Ratios are comparable across document lengths.
RATIO_FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "short_word_share": ("n_short_words", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "exclamation_rate": ("n_exclamations", "n_words"),
    "full_stop_rate": ("n_full_stops", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
}

# Increasing these features must never raise the score, regardless of the training labels.
MONOTONE_CONSTRAINTS = {
    "symbol_share": -1,
    "capital_share": -1,
    "exclamation_rate": -1,
    "dup_line_share": -1,
    "repeat_share": -1,
}

_COUNT_SCHEMA = ", ".join(f"{name} long" for name in COUNT_COLUMNS)


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add or replace the `COUNT_COLUMNS`, computed over the full text. All counts are 0 for null or empty text.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. Blank lines are ignored, and
    `n_dup_lines` counts duplicates of an earlier line. `n_repeat_words` counts the words covered by any trigram that
    occurs more than once.
    """
    return with_computed_columns(
        docs, as_text(text), _compute_statistics, _COUNT_SCHEMA
    )


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    max_examples: int = 40_000,
    monotone_constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    boosting_params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit boosted trees on at most `max_examples` labelled documents (1 is good), collecting counts but no text.

    `monotone_constraints` makes the score increasing (1) or decreasing (-1) in the given `RATIO_FEATURES`. Null
    labels and keys are ignored, and keys are deduplicated. With no labels, every score is 0.5.
    """
    if unknown_features := set(monotone_constraints) - set(RATIO_FEATURES):
        raise ValueError(f"No such features: {sorted(unknown_features)}")
    keyed_labels = labels.select(
        F.col(key).alias("key"), F.col(label).cast("int").alias("label")
    )
    examples = (
        with_statistics(
            sample_labelled_documents(docs, keyed_labels, max_examples, key, text)
        )
        .drop("text")
        .toArrow()
    )
    examples = examples.sort_by([(name, "ascending") for name in examples.column_names])
    columns = {name: examples[name].to_numpy() for name in examples.column_names}
    constraint_signs = np.array(
        [monotone_constraints.get(name, 0) for name in RATIO_FEATURES]
    )
    return fit_forest(
        _compute_features(columns),
        columns["label"] > 0,
        constraint_signs,
        boosting_params,
    )


def score_quality(
    docs: DataFrame,
    forest: Forest,
    text: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    threshold: float = 0.5,
) -> DataFrame:
    """Add the `with_statistics` columns, the model's `score`, `base_failed` and `kept`, without a shuffle.

    A document fails the base rules if it has too few words (including null and empty text) or too many repeated
    words. `kept` is true if it passes the rules and scores at least `threshold`. Rows are scored independently,
    including duplicates. Existing columns with the same names are replaced.
    """

    def score_batch(texts: pa.Array) -> dict:
        counts = _compute_statistics(texts)
        return counts | {"score": forest.predict(_compute_features(counts))}

    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    scored_docs = with_computed_columns(
        docs, as_text(text), score_batch, f"{_COUNT_SCHEMA}, score double"
    )
    return scored_docs.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("score") >= threshold),
        }
    )


def _compute_features(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator in RATIO_FEATURES.values()
        ]
    )


def _compute_statistics(column: pa.Array) -> dict[str, np.ndarray]:
    texts = Texts.of(column)
    in_word = ~texts.is_space()
    words = texts.runs(in_word)
    text_indices = words.owners()
    line_counts, distinct_line_counts = _count_lines(texts, words)
    return {
        "n_words": words.per_text,
        "word_chars": texts.count(in_word & (texts.data >> 6 != 0b10)),
        "n_symbols": texts.count(
            np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS])
        ),
        "n_dup_lines": line_counts - distinct_line_counts,
        "n_repeat_words": np.bincount(
            text_indices[_in_repeated_window(texts.hashes(words), text_indices)],
            minlength=len(column),
        ),
        "n_lines": line_counts,
        "n_short_words": np.bincount(
            text_indices[words.ends - words.starts <= 3], minlength=len(column)
        ),
        "n_capitals": texts.count(texts.between("A", "Z")),
        "n_digits": texts.count(texts.between("0", "9")),
        "n_exclamations": texts.count(texts.data == ord("!")),
        "n_full_stops": texts.count(texts.data == ord(".")),
    }


def _count_lines(texts: Texts, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = texts.runs(texts.data != ord("\n"))
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    text_indices = lines.owners()[has_word]
    _, first_indices = np.unique(
        texts.hashes(lines)[has_word] + text_indices.astype(np.uint64) * GOLDEN_GAMMA,
        return_index=True,
    )
    return np.bincount(text_indices, minlength=len(lines.per_text)), np.bincount(
        text_indices[first_indices], minlength=len(lines.per_text)
    )


def _in_repeated_window(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a trigram that occurs more than once in the same text."""
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    trigram_keys = (
        window_hashes(hashes, 3)[starts]
        + text_indices[starts].astype(np.uint64) * GOLDEN_GAMMA
    )
    order = np.argsort(trigram_keys)
    trigram_counts = np.diff(run_starts(trigram_keys[order]), append=len(order))
    repeated_starts = starts[order[np.repeat(trigram_counts > 1, trigram_counts)]]
    is_repeated = np.zeros(len(hashes), bool)
    for offset in range(3):
        is_repeated[repeated_starts + offset] = True
    return is_repeated
