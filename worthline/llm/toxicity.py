"""Toxicity scoring with non-negative positive-unlabelled (PU) learning (Kiryo et al. 2017).

No text is treated as a negative example. Given a toxic class prior p, the risk on negatives is estimated as the risk
on unlabelled texts minus p times that on toxic texts. Overfitting drives this estimate below zero, so whenever it is
negative the gradient step increases it instead.

In both training and scoring, a text is split into overlapping windows that cover all of it, and its odds are the mean
of the window odds. A uniformly toxic text therefore gets the same score at any length. The highest-scoring window
dominates the mean, but is discounted as the window count grows, since long non-toxic texts have some high-scoring
windows by chance.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worthline.llm.arrays import (
    Spans,
    Texts,
    factorise,
    positions_in_group,
    run_starts,
    slice_by_bytes,
    group_offsets,
)
from worthline.llm.boosting import sigmoid
from worthline.llm.exchange import map_batches
from worthline.llm.frames import (
    with_computed_columns,
    as_text,
    sample_labelled_documents,
    sample_distinct,
)
from worthline.operators.relational import skew_safe_join
from worthline.sources.scratch import Scratch

THRESHOLD = 0.3

# Each word yields itself and its prefixes of these byte lengths as terms, so unseen inflections still match.
_STEM_BYTES = (4, 5, 6, 7)

# Sliding window stride. Windows are two strides long, and the last one is shifted back to end where the text does.
_STRIDE_WORDS = 100

# Bytes of text per chunk when counting terms, because the term arrays are many times larger than the text.
_SLICE_BYTES = 1 << 19


class ToxicityModel(NamedTuple):
    """Logistic model over per-window term counts. Weights are non-negative, so no term can offset another."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float


class TrainingConfig(NamedTuple):
    """Sample size limits and training hyperparameters.

    `sparsity` is the L1 penalty per unit of weight, measured in false negatives. It is scaled up for terms with
    less evidence.
    """

    max_labelled: int = 20_000
    max_unlabelled: int = 10_000
    steps: int = 400
    step_size: float = 0.1
    sparsity: float = 0.05


class Features(NamedTuple):
    """Sparse window-by-term matrix in COO format, sorted by window. `windows` holds each text's window count."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    windows: np.ndarray | int = 1

    def margins(self, weights: np.ndarray, bias: float, num_texts: int) -> np.ndarray:
        """Return the log odds of each text."""
        return self.pooled(weights, bias, num_texts)[0]

    def pooled(
        self, weights: np.ndarray, bias: float, num_texts: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log odds of each text and each window's share of its text's odds."""
        window_counts = np.broadcast_to(self.windows, num_texts)
        margins = np.bincount(
            self.rows, self.values * weights[self.columns], window_counts.sum()
        )
        offsets = group_offsets(window_counts)
        max_margins = np.maximum.reduceat(margins, offsets)
        odds = np.exp(margins - np.repeat(max_margins, window_counts))
        totals = np.add.reduceat(odds, offsets)
        return bias + max_margins + np.log(totals / window_counts), odds / np.repeat(
            totals, window_counts
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    key: str = "doc_id",
    text: str = "text",
    prior: float | None = None,
    how: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on the documents labelled 1 and a sample of all documents, regardless of label.

    Terms are selected by document frequency over the full corpus; only their weights are fitted on the sample.

    `prior` is the fraction of toxic texts and defaults to the fraction of 1s among the labelled texts. Labels of 0
    are used only for this default, so pass it explicitly if only toxic texts are labelled. Texts are deduplicated,
    and null keys and labels are ignored. If there are no toxic examples, the model scores every text 0.
    """
    if prior is not None and not 0 < prior < 1:
        raise ValueError(f"prior must lie between 0 and 1, not {prior}")
    binary_labels = labels.select(
        F.col(key).alias("key"), (F.col(label).cast("int") > 0).alias("label")
    )
    labelled = sample_labelled_documents(
        docs, binary_labels, how.max_labelled, key, text
    )
    texts = docs.select(as_text(text).alias("text"))
    unlabelled = sample_distinct(texts, how.max_unlabelled)
    with Scratch(docs.sparkSession, "toxicity") as scratch:
        hashed = labelled.select(
            "label",
            F.xxhash64("text"),
            F.when(F.col("label"), F.col("text")).alias("text"),
        )
        deduplicated = scratch.stage(hashed.distinct().select("text", "label"))
        num_toxic, num_labelled = deduplicated.agg(
            F.count_if("label"), F.count("*")
        ).first()
        if not num_toxic:
            return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf)
        prior = prior or num_toxic / (num_labelled + 1)
        examples = scratch.stage(
            deduplicated.filter("label").union(
                unlabelled.withColumn("label", F.lit(False))
            )
        )
        terms, evidence = _select_discriminative_terms(
            deduplicated.filter("label"), _deduplicate_texts(texts, scratch), prior
        )
        features, is_toxic = _collect_features(examples, terms)
    return ToxicityModel(terms, *fit(features, is_toxic, evidence, prior, how))


def score(
    docs: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add a per-text `score` from 0 to 1 and `predicted` (1 at or above the threshold), without a shuffle.

    Null and empty texts score the same as any text with no model terms. Duplicate rows are preserved, and existing
    columns with the output names are overwritten.
    """

    def score_batch(texts: pa.Array) -> dict:
        scores = sigmoid(
            _extract_features(texts, model.terms).margins(
                model.weights, model.bias, len(texts)
            )
        )
        return {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}

    return with_computed_columns(
        docs, as_text(text), score_batch, "score double, predicted int"
    )


def fit(
    features: Features,
    is_toxic: np.ndarray,
    evidence: np.ndarray,
    prior: float,
    how: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias by minimising the non-negative sigmoid risk with Adam.

    Rows where `is_toxic` is false are treated as unlabelled.
    """
    num_terms = len(evidence)
    positive_weights = is_toxic * prior / is_toxic.sum()
    l1_penalties = (
        how.sparsity
        * positive_weights.max()
        * np.sqrt(evidence.max(initial=0) / evidence)
    )
    negative_weights = ~is_toxic / (~is_toxic).sum() - positive_weights
    parameters = np.append(np.zeros(num_terms), np.log(prior / (1 - prior)))
    moment1 = np.zeros(num_terms + 1)
    moment2 = np.zeros(num_terms + 1)
    for step in range(1, how.steps + 1):
        margins, window_shares = features.pooled(
            parameters[:-1], parameters[-1], len(is_toxic)
        )
        scores = sigmoid(margins)
        margin_grads = (
            scores
            * (1 - scores)
            * (
                -negative_weights
                if negative_weights @ scores < 0
                else negative_weights - positive_weights
            )
        )
        window_grads = np.repeat(margin_grads, features.windows) * window_shares
        term_grads = np.bincount(
            features.columns, features.values * window_grads[features.rows], num_terms
        )
        gradient = np.append(term_grads + l1_penalties, margin_grads.sum())
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.999 * moment2 + 0.001 * gradient**2
        parameters -= (
            how.step_size
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.999**step)) + 1e-3)
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])


def _extract_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, Spans]:
    """Tokenise the texts and return all terms, each term's source word index, and the word spans."""
    texts = Texts.of(pc.utf8_lower(column))
    words = texts.runs(
        texts.between("a", "z") | texts.between("0", "9") | (texts.data >= 0x80)
    )
    lengths, word_ids = words.ends - words.starts, np.arange(len(words.starts))
    prefixes = texts.heads(words.starts, lengths)
    stems = [
        (
            prefixes[lengths >= size] & np.uint64((1 << 8 * size) - 1),
            word_ids[lengths >= size],
        )
        for size in _STEM_BYTES
    ]
    terms, word_ids = map(np.concatenate, zip((texts.hashes(words), word_ids), *stems))
    return terms.view(np.int64), word_ids, words


def _extract_features(column: pa.Array, vocabulary: np.ndarray) -> Features:
    terms, word_ids, words = _extract_terms(column)
    columns = (
        pc.index_in(pa.array(terms), pa.array(vocabulary)).fill_null(-1).to_numpy()
    )
    word_ids, columns = word_ids[columns >= 0], columns[columns >= 0]
    text_ids = words.owners()[word_ids]
    positions = positions_in_group(words.per_text)[word_ids]
    window_counts = np.maximum((words.per_text - 1) // _STRIDE_WORDS, 1)
    offsets = group_offsets(window_counts)[text_ids]
    last_window = window_counts[text_ids] - 1
    stride_ids = positions // _STRIDE_WORDS
    window_assignments = [
        (stride_ids, stride_ids < last_window),
        (stride_ids - 1, (stride_ids > 0) & (stride_ids <= last_window)),
        (last_window, positions >= words.per_text[text_ids] - 2 * _STRIDE_WORDS),
    ]
    packed_keys = np.concatenate(
        [
            ((offsets + window) << 32 | columns)[mask]
            for window, mask in window_assignments
        ]
    )
    packed_keys, counts = np.unique(packed_keys, return_counts=True)
    return Features(
        packed_keys >> 32, packed_keys & 0xFFFFFFFF, np.log1p(counts), window_counts
    )


def _deduplicate_texts(texts: DataFrame, scratch: Scratch) -> DataFrame:
    """Deduplicate on `text`. Unique texts avoid a shuffle as long as few texts have duplicates."""
    hashed = texts.withColumn("digest", F.xxhash64("text"))
    duplicate_digests = scratch.stage(
        hashed.groupBy("digest").count().filter("count > 1").select("digest")
    )
    unique, duplicates = (
        skew_safe_join(hashed, duplicate_digests, ["digest"], how)
        for how in ("left_anti", "left_semi")
    )
    return unique.select("text").union(duplicates.select("text").distinct())


def _document_frequencies(
    texts: DataFrame, vocabulary: pa.Array | None = None
) -> DataFrame:
    """Return the document frequency (`holders`) of each `term`, optionally restricted to `vocabulary`.

    The null term holds the total number of texts.
    """

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        doc_terms = []
        for chunk in slice_by_bytes(batch["text"], _SLICE_BYTES):
            terms, word_ids, words = _extract_terms(chunk)
            unique_terms, columns = factorise(terms)
            packed_keys = np.sort(words.owners()[word_ids] << 32 | columns)
            doc_terms.append(
                unique_terms[packed_keys[run_starts(packed_keys)] & 0xFFFFFFFF]
            )
        counts = pa.chunked_array(
            [*doc_terms, pa.nulls(len(batch), pa.int64())], pa.int64()
        ).value_counts()
        if vocabulary is not None:
            counts = counts.filter(pc.is_in(counts.field("values"), vocabulary))
        yield pa.record_batch(counts.flatten(), ["term", "holders"])

    partial_counts = map_batches(
        texts.select("text"), count_batch, "term long, holders long"
    )
    return partial_counts.groupBy("term").agg(F.sum("holders").alias("holders"))


def _select_discriminative_terms(
    toxic_texts: DataFrame, all_texts: DataFrame, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms with high lift in toxic texts relative to all texts, and their evidence scores."""
    candidates = (
        _document_frequencies(toxic_texts)
        .filter("holders > 1 OR term IS NULL")
        .toArrow()
        .sort_by("term")
    )
    terms = candidates["term"].combine_chunks()
    toxic_counts = candidates["holders"].to_numpy()
    frequencies = _document_frequencies(all_texts, terms).toArrow()
    corpus_counts = (
        frequencies["holders"]
        .take(pc.index_in(terms, frequencies["term"].combine_chunks()))
        .fill_null(0)
        .to_numpy()
    )
    # The null term, which holds the total text count, sorts last.
    lift = np.minimum(
        toxic_counts[:-1]
        / toxic_counts[-1]
        * corpus_counts[-1]
        / (corpus_counts[:-1] + 1),
        1 / prior,
    )
    selected = np.flatnonzero(lift > prior**-0.5)
    return terms.take(selected).to_numpy(), toxic_counts[selected] * np.log(
        lift[selected]
    )


def _collect_features(
    examples: DataFrame, terms: np.ndarray
) -> tuple[Features, np.ndarray]:
    def featurise_batch(texts: pa.Array) -> dict:
        features = _extract_features(texts, terms)
        offsets = group_offsets(features.windows)
        rows, columns, values = (
            np.split(array, np.searchsorted(features.rows, offsets[1:]))
            for array in features[:3]
        )
        local_rows = [text_rows - offset for text_rows, offset in zip(rows, offsets)]
        return {
            "rows": local_rows,
            "columns": columns,
            "values": values,
            "windows": features.windows,
        }

    feature_schema = (
        "rows array<long>, columns array<long>, values array<double>, windows long"
    )
    table = (
        with_computed_columns(examples, F.col("text"), featurise_batch, feature_schema)
        .withColumn("text", F.xxhash64("text"))
        .toArrow()
    )
    table = table.sort_by([("label", "ascending"), ("text", "ascending")])
    coo_arrays = [
        table[name].combine_chunks() for name in ("rows", "columns", "values")
    ]
    local_rows, columns, values = (array.flatten().to_numpy() for array in coo_arrays)
    text_ids = coo_arrays[0].value_parent_indices().to_numpy()
    window_counts = table["windows"].to_numpy()
    return (
        Features(
            group_offsets(window_counts)[text_ids] + local_rows,
            columns,
            values,
            window_counts,
        ),
        table["label"].to_numpy(),
    )
