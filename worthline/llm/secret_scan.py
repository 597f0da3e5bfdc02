"""Detect and redact credentials using fixed regex rules and formats inferred from known credentials.

A token's shape is its sequence of character classes. One automaton is learned per credential kind, plus one for
ordinary long tokens. Training uses only shapes, so the model contains no secrets.
"""

import math
import re
import string
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worthline.llm.frames import (
    with_computed_columns,
    as_text,
    temp_column_name,
    sample_distinct,
)
from worthline.llm.grammar import Automaton, infer_automaton
from worthline.sources.scratch import Scratch

PLACEHOLDER = "[SECRET]"

# The default threshold requires a likelihood ratio of about 3,000:1 in favour of a credential.
MIN_LOG_ODDS = 8.0

# Character classes: digits, hex and non-hex letters in each case, each token punctuation mark, and a catch-all.
_TOKEN_CHARACTERS = (
    string.digits + string.ascii_lowercase + string.ascii_uppercase + "+/_.=-"
)
_CHARACTER_CLASSES = "9" * 10 + "h" * 6 + "a" * 20 + "H" * 6 + "A" * 20 + "+/_.=-"
_ALPHABET = "9haHA+/_.=-?"
_SHAPE_TRANSLATION = str.maketrans(_TOKEN_CHARACTERS, _CHARACTER_CLASSES)

_SPAN_SCHEMA = "struct<kind: string, start: long, end: long, value_start: long, inferred: boolean, log_odds: double>"


class Rule(NamedTuple):
    """A regex whose last group (or whole match, if it has none) is a value of at least `min_length` characters.

    `hint` is a cheaper prefilter regex that must match every text containing such a value.
    """

    pattern: str
    min_length: int
    hint: str

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, re.Match]]:
        """Yield (row index, match) for each leftmost non-overlapping match whose value meets `min_length`."""
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, self.hint).to_numpy(zero_copy_only=False)
        ):
            for match in re.finditer(self.pattern, texts[row].as_py(), re.ASCII):
                if len(_value(match)) >= self.min_length:
                    yield row, match


BASE_RULES = {
    "assign": Rule(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        "[:=]",
    ),
    "access": Rule("AKIA[A-Z0-9]+", 18, "AKIA"),
    "hex": Rule("[0-9a-f]{16,}", 16, "[0-9a-f]{16}"),
}

_MIN_SECRET_LENGTH = min(rule.min_length for rule in BASE_RULES.values())

# Matches any run of token characters long enough to be a credential, excluding a trailing full stop.
_CANDIDATE_RULE = Rule(
    f"[A-Za-z0-9+/_-][A-Za-z0-9+/_.=-]{{{_MIN_SECRET_LENGTH - 2},}}[A-Za-z0-9+/_=-]",
    _MIN_SECRET_LENGTH,
    f"[A-Za-z0-9+/_.=-]{{{_MIN_SECRET_LENGTH}}}",
)


class SecretFormats(NamedTuple):
    """One automaton per credential kind, plus a background automaton for ordinary tokens."""

    kinds: dict[str, Automaton]
    ordinary: Automaton

    def best(self, token: str) -> tuple[str | None, float | None]:
        """Return the most likely kind and its log odds against the better of the background and uniform models."""
        if not self.kinds:
            return None, None
        shape = token.translate(_SHAPE_TRANSLATION)
        log_likelihood, kind = max(
            (automaton.log_likelihood(shape), kind)
            for kind, automaton in self.kinds.items()
        )
        uniform_log_likelihood = -len(shape) * math.log(len(_ALPHABET))
        return kind, log_likelihood - max(
            self.ordinary.log_likelihood(shape), uniform_log_likelihood
        )


def labelled_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """Return the `kind` and `value` of every base rule match, plus the other candidate tokens with a null kind."""

    def extract_tokens(texts: pa.Array) -> dict:
        return {
            "tokens": [
                [(kind, _value(match)) for kind, match in matches]
                for matches in _find_tokens(texts)
            ]
        }

    texts = docs.select(as_text(text).alias("text"))
    docs_with_tokens = with_computed_columns(
        texts,
        F.col("text"),
        extract_tokens,
        "tokens array<struct<kind: string, value: string>>",
    )
    return docs_with_tokens.select(F.inline("tokens"))


def learn_formats(
    examples: DataFrame, max_examples: int = 1000, *, max_kinds: int = 256
) -> SecretFormats:
    """Infer credential formats from rows of `kind` and `value`, where a null kind marks an unlabelled token.

    Each kind is learned from the shapes of at most `max_examples` distinct values, which are never truncated.
    Raises ValueError if there are more than `max_kinds` kinds. Null and empty values are ignored. With no credential
    examples, no format is learned and only the base rules apply.
    """
    non_empty_examples = examples.filter(F.length("value") > 0)
    shape = F.translate(
        F.regexp_replace("value", "[^A-Za-z0-9+/_.=-]", "?"),
        _TOKEN_CHARACTERS,
        _CHARACTER_CLASSES,
    )
    shape_counts: dict[str | None, dict[str, int]] = {}
    with Scratch(examples.sparkSession, "shapes") as scratch:
        staged_shapes = scratch.stage(
            non_empty_examples.select(
                "kind", shape.alias("shape"), F.hash("value").alias("identity")
            )
        )
        if staged_shapes.select("kind").dropna().distinct().count() > max_kinds:
            raise ValueError(f"There are more than {max_kinds} kinds of credential")
        sample = sample_distinct(staged_shapes, max_examples, per=["kind"])
        for kind, symbols, count in sample.groupBy("kind", "shape").count().collect():
            shape_counts.setdefault(kind, {})[symbols] = count
    unlabelled_shapes = shape_counts.pop(None, {})
    automata = {
        kind: infer_automaton(shape_counts[kind], _ALPHABET)
        for kind in sorted(shape_counts)
    }
    for kind, automaton in automata.items():
        unlabelled_shapes = _exclude_credential_shapes(
            unlabelled_shapes, automaton, shape_counts[kind]
        )
    return SecretFormats(automata, infer_automaton(unlabelled_shapes, _ALPHABET))


def scan_secrets(
    docs: DataFrame,
    formats: SecretFormats,
    text: str = "text",
    min_log_odds: float = MIN_LOG_ODDS,
) -> DataFrame:
    """Add or replace `secrets`, the spans detected in the full text, ordered by start then rule. Does not shuffle.

    Each span has a `kind`, `start` and exclusive `end` offsets in code points, the `value_start` of the credential
    itself, and its format's `log_odds`. Every `BASE_RULES` match is reported. A candidate not fully covered by those
    matches is reported as `inferred` if its log odds are at least `min_log_odds`. Null or empty text has no spans,
    and duplicate rows are preserved.
    """
    return with_computed_columns(
        docs,
        as_text(text),
        lambda texts: {"secrets": _find_secret_spans(texts, formats, min_log_odds)},
        f"secrets array<{_SPAN_SCHEMA}>",
    )


def redact(
    docs: DataFrame,
    formats: SecretFormats,
    text: str = "text",
    min_log_odds: float = MIN_LOG_ODDS,
) -> DataFrame:
    """Add `secrets` as in `scan_secrets` and replace each credential in the text with `PLACEHOLDER`.

    Span offsets refer to the original text. Overlapping credentials share a placeholder, and null text stays null.
    """

    def redact_batch(texts: pa.Array) -> dict:
        spans_per_text = _find_secret_spans(texts, formats, min_log_odds)
        redacted_texts = [
            _redact_spans(raw_text.as_py(), spans) if spans else None
            for raw_text, spans in zip(texts, spans_per_text)
        ]
        return {"secrets": spans_per_text, redacted_col: redacted_texts}

    redacted_col = temp_column_name("clean")
    redacted_docs = with_computed_columns(
        docs,
        as_text(text),
        redact_batch,
        f"secrets array<{_SPAN_SCHEMA}>, {redacted_col} string",
    )
    return redacted_docs.withColumn(text, F.coalesce(redacted_col, text)).drop(
        redacted_col
    )


def _redact_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for start, end in sorted(
        (value_start, end) for _, _, end, value_start, *_ in spans
    ):
        if start >= cursor:
            parts += [text[cursor:start], PLACEHOLDER]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _exclude_credential_shapes(
    shape_counts: dict[str, int],
    automaton: Automaton,
    credential_shapes: dict[str, int],
) -> dict[str, int]:
    """Filter out shapes that contain a digit and fit a credential format about as well as its training examples.

    Unlabelled tokens include undetected credentials, which must not contaminate the background model.
    """

    def mean_log_likelihood(shape: str) -> float:
        return automaton.log_likelihood(shape) / len(shape)

    threshold = 1.1 * np.quantile(
        list(map(mean_log_likelihood, credential_shapes)), 0.02
    )
    return {
        shape: count
        for shape, count in shape_counts.items()
        if "9" not in shape or mean_log_likelihood(shape) < threshold
    }


def _value(match: re.Match) -> str:
    return match[match.re.groups]


def _find_tokens(texts: pa.Array) -> list[list[tuple[str | None, re.Match]]]:
    """Return (kind, match) pairs per text: base rule matches, then candidates they don't fully cover (kind None)."""
    matches_per_text = [[] for _ in range(len(texts))]
    coverage_masks = {}
    for kind, rule in BASE_RULES.items():
        for row, match in rule.matches(texts):
            matches_per_text[row].append((kind, match))
            if row not in coverage_masks:
                coverage_masks[row] = np.zeros(len(match.string), bool)
            coverage_masks[row][match.start() : match.end()] = True
    for row, match in _CANDIDATE_RULE.matches(texts):
        if (
            row not in coverage_masks
            or not coverage_masks[row][match.start() : match.end()].all()
        ):
            matches_per_text[row].append((None, match))
    return matches_per_text


def _find_secret_spans(
    texts: pa.Array, formats: SecretFormats, min_log_odds: float
) -> list[list[tuple]]:
    classify_token = cache(formats.best)

    def iter_secret_spans(tokens: list[tuple[str | None, re.Match]]) -> Iterator[tuple]:
        for kind, match in tokens:
            predicted_kind, log_odds = classify_token(_value(match))
            if kind is not None or (
                predicted_kind is not None and log_odds >= min_log_odds
            ):
                yield kind or predicted_kind, *match.span(), match.start(
                    match.re.groups
                ), kind is None, log_odds

    return [
        sorted(iter_secret_spans(tokens), key=lambda span: span[1])
        for tokens in _find_tokens(texts)
    ]
