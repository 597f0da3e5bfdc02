"""Language identification by cross-parsing (Ziv and Merhav 1993).

A text is cut greedily into the longest phrases that occur in a language's reference text. The number of phrases
times the logarithm of the reference's length estimates the text's cross-entropy, and the least one wins.
"""

import pickle
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worthline.llm.arrays import Texts, positions_in_group, group_offsets
from worthline.llm.frames import with_computed_columns, as_text, sample_distinct
from worthline.sources.scratch import Scratch

UNDETERMINED = "und"

# Texts are parsed in windows of this many bytes, all in step, so a long text is no slower than many short ones.
WINDOW = 512

# References are made of short passages from many documents, so that no odd document shapes a language.
_PASSAGE_LENGTH = 128


class SuffixAutomaton(NamedTuple):
    """The edges of the least automaton that accepts every substring of a reference text. State 0 is the start."""

    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray
    reference_bytes: int

    @classmethod
    def of(cls, reference: bytes) -> "SuffixAutomaton":
        """Build it in linear time, one byte after the other (Blumer et al. 1985)."""
        edges, link, depth, last = [{}], [-1], [0], 0

        def add_state(its_edges: dict, its_link: int, its_depth: int) -> int:
            edges.append(its_edges)
            link.append(its_link)
            depth.append(its_depth)
            return len(edges) - 1

        for symbol in reference:
            state, last = last, add_state({}, 0, depth[last] + 1)
            while state >= 0 and symbol not in edges[state]:
                edges[state][symbol] = last
                state = link[state]
            if state < 0:
                continue
            link[last] = target = edges[state][symbol]
            if depth[target] > depth[state] + 1:
                link[last] = link[target] = clone = add_state(
                    dict(edges[target]), link[target], depth[state] + 1
                )
                while state >= 0 and edges[state].get(symbol) == target:
                    edges[state][symbol] = clone
                    state = link[state]
        flat = np.array(
            [(state, *edge) for state, out in enumerate(edges) for edge in out.items()],
            np.int32,
        )
        return cls(
            flat[:, 0].copy(),
            flat[:, 1].astype(np.uint8),
            flat[:, 2].copy(),
            len(reference),
        )

    def count_phrases(self, windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The number of longest matches that each window falls into. `windows` has one column per window."""
        columns, table = self._restarting_table()
        symbols = columns[windows]
        state = np.zeros(len(lengths), np.int32)
        restarts = np.empty(windows.shape, bool)
        for step, symbol in enumerate(symbols):
            state = table.take(np.abs(state) + symbol)
            np.less_equal(state, 0, out=restarts[step])
        # A byte that the reference lacks is a phrase of its own, so the next one starts a phrase too.
        restarts[1:] |= symbols[:-1] == 0
        restarts[0] = True
        return (restarts & (np.arange(len(windows))[:, None] < lengths)).sum(axis=0)

    def _restarting_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Each byte's column, and the offsets of next states: negated where the match ends and a new one starts."""
        alphabet = self.symbols[self.sources == 0]
        columns = np.zeros(256, np.uint8)
        width = len(alphabet) + 1
        columns[alphabet] = np.arange(1, width)
        from_start = np.append(0, self.targets[self.sources == 0]).astype(np.int32)
        table = np.tile(-from_start * width, self.targets.max() + 1)
        table[self.sources * width + columns[self.symbols]] = self.targets * width
        return columns, table


def train(
    docs: DataFrame,
    lang: str = "lang",
    text: str = "text",
    max_documents: int = 1000,
    reference_bytes: int = 1 << 16,
    max_languages: int = 256,
) -> dict[str, SuffixAutomaton]:
    """One automaton per language, each built in a task from a bounded sample of its labelled text.

    A reference has at most `reference_bytes` from at most `max_documents` distinct texts, and its automaton under
    30 bytes for each of them. More than `max_languages` labels are an error, which bounds the whole model. Rows
    with a null language or without a letter teach nothing.
    """
    labelled = docs.select(
        F.col(lang).cast("string").alias("lang"), as_text(text).alias("text")
    ).dropna()
    if labelled.select("lang").distinct().count() > max_languages:
        raise ValueError(f"Column {lang} names more than {max_languages} languages")
    sample = sample_distinct(
        labelled.filter(F.col("text").rlike(r"\p{L}")), max_documents, per=["lang"]
    )
    passages = with_computed_columns(
        sample, F.col("text"), _extract_passages, "passages array<binary>"
    )

    def build(group: pa.Table) -> pa.Table:
        automaton = SuffixAutomaton.of(b"\n".join(sorted(group["passage"].to_pylist())))
        return pa.table(
            {"lang": group["lang"][:1], "automaton": [pickle.dumps(tuple(automaton))]}
        )

    with Scratch(docs.sparkSession, "passages") as scratch:
        passages = scratch.stage(
            passages.select("lang", F.explode("passages").alias("passage"))
        )
        chosen = sample_distinct(
            passages, reference_bytes // _PASSAGE_LENGTH, per=["lang"]
        )
        built = (
            chosen.groupBy("lang")
            .applyInArrow(build, "lang string, automaton binary")
            .collect()
        )
    return {
        name: SuffixAutomaton(*pickle.loads(automaton))
        for name, automaton in sorted(built)
    }


def identify_language(
    docs: DataFrame, automata: Mapping[str, SuffixAutomaton], text: str = "text"
) -> DataFrame:
    """Add `lang_pred` and its `score` from 0 to 1 for each whole text, without a shuffle.

    Case, digits and ASCII punctuation are ignored. A text that is null or has no letter is `und` with score 0, as is
    every text if no language was learned. Of tied languages the first by name wins. Repeated rows stay repeated,
    and columns of the added names are replaced.
    """
    names = sorted(automata)

    def compute(texts: pa.Array) -> dict:
        predicted = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        if names and has_letter.any():
            bits = cross_entropies(
                texts.filter(has_letter), [automata[name] for name in names]
            )
            predicted[has_letter] = np.array(names, object)[bits.argmin(axis=1)]
            # The estimate's noise grows with the root of its size, so leads are measured in that unit.
            least = bits.min(axis=1, keepdims=True)
            score[has_letter] = 1 / np.exp((least - bits) / np.sqrt(least)).sum(axis=1)
        return {"lang_pred": predicted, "score": score}

    return with_computed_columns(
        docs, as_text(text), compute, "lang_pred string, score double"
    )


def cross_entropies(texts: pa.Array, automata: list[SuffixAutomaton]) -> np.ndarray:
    """The estimated bits of each text (rows) in each language (columns).

    A phrase costs a position in the reference. It is never taken to cost less than in a few passages, or a
    language with next to no reference would win by spelling everything out.
    """
    windows, lengths, owners = _split_into_windows(texts, WINDOW)
    by_step = np.ascontiguousarray(windows.T)
    phrases = [
        np.bincount(owners, one.count_phrases(by_step, lengths), len(texts))
        for one in automata
    ]
    return np.column_stack(phrases) * np.log2(
        [max(one.reference_bytes, 8 * _PASSAGE_LENGTH) for one in automata]
    )


def _split_into_windows(
    column: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased words with one space after each, cut into rows of bytes; the rows' lengths; and their texts."""
    texts = Texts.of(pc.utf8_lower(column))
    in_word = texts.between("a", "z") | (texts.data >= 0x80)
    kept = in_word | np.roll(in_word, 1)
    letters = np.append(
        np.where(in_word, texts.data, np.uint8(ord(" ")))[kept],
        np.zeros(width, np.uint8),
    )
    sizes = texts.count(kept)
    per_text = -(-sizes // width)
    owners = np.repeat(np.arange(len(sizes)), per_text)
    skipped = positions_in_group(per_text) * width
    windows = np.lib.stride_tricks.sliding_window_view(letters, width)[
        group_offsets(sizes)[owners] + skipped
    ]
    return windows, np.minimum(sizes[owners] - skipped, width), owners


def _extract_passages(texts: pa.Array) -> dict:
    passages = [[] for _ in range(len(texts))]
    for window, length, owner in zip(*_split_into_windows(texts, _PASSAGE_LENGTH - 1)):
        passages[owner].append(window[:length].tobytes())
    return {"passages": passages}
