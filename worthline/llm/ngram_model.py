"""A scalable n-gram language model stored in sharded Elias-Fano tries.

The model uses interpolated absolute discounting. For a context h followed by c(h) tokens of t(h) distinct types,

    P(w | h) = max(c(h w) - D, 0) / c(h)  +  D t(h) / c(h) * P(w | h without its first word),

down to P(w) = (c(w) + 0.1) / (N + 0.1 (V + 1)) for N tokens and vocabulary size V. The tries store exact unigram
counts, and quantise discounted probabilities and back-off weights to one byte each. No n-gram is pruned.

N-grams are sharded by context. Hot contexts are salted across all shards, and their totals are kept in a small
lookup table, so results do not depend on the number of shards. The tries are never collected or broadcast: each
block of documents sends the shards lookup requests for its distinct n-grams.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from worthline.llm import exchange
from worthline.llm.arrays import (
    Texts,
    combine_hashes,
    factorise,
    find_in_sorted,
    pick,
    positions_in_group,
    run_starts,
    group_offsets,
)
from worthline.llm.elias_fano import Trie
from worthline.llm.exchange import (
    SELF_TOPIC,
    Message,
    read_block_rows,
    by_shard,
    pack_arrays,
    unpack_arrays,
)
from worthline.llm.frames import as_text
from worthline.operators.relational import union_all
from worthline.sources.scratch import Scratch

PSEUDO_COUNT = 0.1

# Token code that marks the start and end of a text.
_BOUNDARY_TOKEN = 0

# Maximum number of frequent words encoded by rank, which compresses well. All other words are encoded by hash.
_RANKED_WORDS = 1 << 20

# Maps each quantised byte to its probability. Resolution is highest near 1, and the last level is 0.
QUANTISATION_LEVELS = np.append(10 ** -((np.arange(255) / 70) ** 2), 0.0)

_SHARD_SCHEMA = (
    "shard long, trie binary, frequent map<long, long>, kinds map<long, long>"
)
_SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


class Codebook(NamedTuple):
    """Sorted hashes of the most frequent words and their 1-based frequency ranks."""

    hashes: np.ndarray
    ranks: np.ndarray

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """Encode each word as its rank, falling back to its hash with the top bit set."""
        ranks = pick(self.ranks, find_in_sorted(self.hashes, hashes), 0)
        return np.where(ranks > 0, ranks.astype(np.uint64), hashes | np.uint64(1 << 63))


class NgramPartitioner(NamedTuple):
    """Assigns n-grams of one length to shards. Holds the sorted hashes, counts and back-off weights of hot contexts."""

    shards: int
    contexts: np.ndarray
    counts: np.ndarray
    backoffs: np.ndarray

    def spread(self, columns: list[np.ndarray]) -> np.ndarray:
        """Return the index of each n-gram's context among the hot contexts, or -1 if absent."""
        return find_in_sorted(
            self.contexts, combine_hashes(columns[:-1], len(columns[0]))
        )

    def split(self, columns: list[np.ndarray]) -> dict[int, np.ndarray]:
        """Return the row indices assigned to each shard."""
        contexts = combine_hashes(columns[:-1], len(columns[0]))
        keys = np.where(
            find_in_sorted(self.contexts, contexts) >= 0,
            combine_hashes([contexts, columns[-1]], len(contexts)),
            contexts,
        )
        return by_shard(keys % np.uint64(self.shards))


class NgramModel(NamedTuple):
    """The path to a model's tries and the metadata to query them. `routings` has one partitioner per n-gram length."""

    path: str
    tokens: int
    kinds: int
    codebook: Codebook
    routings: list[NgramPartitioner]

    def save(self, spark: SparkSession) -> None:
        """Write the model metadata alongside the tries."""
        tables = [
            (partitioner.shards, pack_arrays(*partitioner[1:]))
            for partitioner in self.routings
        ]
        row = {
            "tokens": self.tokens,
            "kinds": self.kinds,
            "codebook": pack_arrays(*self.codebook),
        }
        row |= {
            "shards": [shards for shards, _ in tables],
            "spread": [packed for _, packed in tables],
        }
        spark.createDataFrame(pa.Table.from_pylist([row])).write.parquet(
            f"{self.path}/summary"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NgramModel":
        """Load a saved model from `path`."""
        row = spark.read.parquet(f"{path}/summary").first()
        partitioners = [
            NgramPartitioner(shards, *unpack_arrays(packed))
            for shards, packed in zip(row.shards, row.spread)
        ]
        return cls(
            path,
            row.tokens,
            row.kinds,
            Codebook(*unpack_arrays(row.codebook)),
            partitioners,
        )


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Encode each positive probability as the one-byte index of its nearest level in `QUANTISATION_LEVELS`."""
    return np.minimum(
        np.rint(70 * np.sqrt(np.abs(np.log10(probabilities)))), 254
    ).astype(np.uint8)


def train(
    docs: DataFrame,
    path: str,
    text: str = "text",
    order: int = 2,
    discount: float = 0.9,
    shard_tokens: int = 1_500_000,
) -> NgramModel:
    """Count all n-grams of up to `order` tokens in the corpus and write their tries to a new directory.

    Texts are split on ASCII whitespace with A-Z lower-cased, and words are identified by a 64-bit hash. Each text
    also gets one end token, which is the only token of a null or empty text. Rows are not deduplicated. Each task
    holds the n-grams of about `shard_tokens` tokens. For empty input, the formula gives every token probability 1.
    """
    if order < 1 or not 0 < discount < 1:
        raise ValueError("order must be at least 1, and discount between 0 and 1")
    spark = docs.sparkSession
    texts = docs.select(as_text(text).alias("text"))
    with Scratch(spark, "vocabulary") as scratch, exchange.shuffles_released(spark):
        partial_counts = exchange.map_batches(
            texts, _count_words, "word long, count long"
        )
        vocabulary = scratch.stage(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        end_token_count = F.sum(F.when(F.isnull("word"), F.col("count")))
        token_count, vocab_size, end_token_count = (
            total or 0
            for total in vocabulary.agg(
                F.sum("count"), F.count("*"), end_token_count
            ).first()
        )
        model = NgramModel(
            path, token_count, vocab_size, _build_codebook(vocabulary.dropna()), []
        )
        shards, hot_contexts = (
            exchange.shard_count(spark, token_count, shard_tokens),
            {},
        )
        for length in range(1, order + 1):
            start_context_hash = (
                combine_hashes(
                    [np.full(1, _BOUNDARY_TOKEN, np.uint64)] * (length - 1), 1
                )
                .view(np.int64)
                .item()
            )
            partitioner = _build_partitioner(
                shards,
                hot_contexts
                | {
                    start_context_hash: max(
                        token_count if length == 1 else end_token_count, 1
                    )
                },
            )
            counts = _emit_ngram_counts(
                vocabulary if length == 1 else texts,
                length,
                model.codebook,
                partitioner,
            )
            tries = exchange.stage_payloads(
                _build_shards(counts, partitioner, discount, token_count),
                f"{path}/{length}-grams",
            )
            model.routings.append(_with_backoffs(partitioner, tries, discount))
            hot_contexts = (
                dict(tries.select(F.explode("frequent")).collect())
                if length < order
                else {}
            )
    return model


def score(
    docs: DataFrame,
    model: NgramModel,
    scratch: Scratch,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Score every row of `docs`, including rows with null or duplicate keys. The result reads from `scratch`.

    Returns the key, the full text's token count (`n_tokens`), its in-vocabulary token count (`n_known`), and its
    log10 probability under the unigram model (`base_score`) and the full model (`score`). Null text is scored as an
    empty string. Only the key and text columns are read.
    """
    spark = docs.sparkSession
    keyed_docs = docs.select(F.col(key).alias("key"), as_text(text).alias("text"))
    blocks = exchange.stage_blocks(keyed_docs, scratch).drop("bytes")
    tries = [
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{model.path}/{length}-grams")
        .selectExpr(
            "shard AS to",
            f"{SELF_TOPIC} AS sender",
            f"{length} AS topic",
            "trie AS payload",
        )
        for length in range(1, len(model.routings) + 1)
    ]
    responses = exchange.deliver(
        union_all(
            [
                exchange.emit_requests(
                    blocks, lambda block: _build_lookup_requests(block, model)
                ),
                *tries,
            ]
        ),
        _handle_lookup_requests,
    )
    output_schema = StructType(
        [keyed_docs.schema["key"], *StructType.fromDDL(_SCORE_SCHEMA)]
    )
    scores = exchange.deliver(
        union_all([blocks, responses]),
        lambda inbox: [_score_block(inbox, model)],
        output_schema,
    )
    return scores.withColumnRenamed("key", key)


def _hash_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = Texts.of(pc.ascii_lower(column))
    words = texts.words()
    return texts.hashes(words), words.per_text


def _count_words(batch: pa.RecordBatch) -> Iterator:
    """Yield the batch's word counts, with end tokens counted under a null word."""
    word_counts = pa.array(_hash_words(batch["text"])[0].view(np.int64)).value_counts()
    yield pa.record_batch(word_counts.flatten(), ["word", "count"])
    yield None, len(batch)


def _build_codebook(word_counts: DataFrame) -> Codebook:
    """Rank the most frequent words, taking as many whole frequency buckets as fit to avoid a full vocabulary sort."""
    bucket = F.floor(4 * F.log2("count"))
    bucket_sizes = sorted(word_counts.groupBy(bucket).count().collect(), reverse=True)
    top_buckets = [
        bucket_id
        for (bucket_id, _), total in zip(
            bucket_sizes, np.cumsum([size for _, size in bucket_sizes])
        )
        if total <= _RANKED_WORDS
    ]
    ranked_words = (
        word_counts.filter(bucket.isin(top_buckets))
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    hashes = ranked_words["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return Codebook(hashes[order], (order + 1).astype(np.uint32))


class _Tokens:
    """Dictionary-encoded tokens for a batch of texts, stored as indices into a sorted array of distinct codes."""

    def __init__(self, column: pa.Array, codebook: Codebook):
        hashes, words_per_text = _hash_words(column)
        unique_hashes, hash_indices = factorise(hashes)
        self.codes, code_indices = np.unique(
            np.append(codebook.codes(unique_hashes), np.uint64(_BOUNDARY_TOKEN)),
            return_inverse=True,
        )
        self.places = np.insert(
            code_indices[hash_indices], np.cumsum(words_per_text), _BOUNDARY_TOKEN
        ).astype(np.int32)
        self.per_text = words_per_text + 1

    def ngrams(self, length: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the sorted distinct n-grams as columns of codes, and the index of the n-gram ending at each token."""
        position = positions_in_group(self.per_text)
        lagged_tokens = [
            np.where(position < lag, _BOUNDARY_TOKEN, np.roll(self.places, lag))
            for lag in range(length)
        ]
        columns, ngram_indices = [self.codes], lagged_tokens.pop()
        while lagged_tokens:
            pairs, ngram_indices = np.unique(
                ngram_indices.astype(np.int64) * len(self.codes) + lagged_tokens.pop(),
                return_inverse=True,
            )
            context_indices, last_token_indices = np.divmod(pairs, len(self.codes))
            columns = [
                *(column[context_indices] for column in columns),
                self.codes[last_token_indices],
            ]
        return columns, ngram_indices


def _build_partitioner(shards: int, spread: dict[int, int]) -> NgramPartitioner:
    contexts = np.array(list(spread), np.int64).view(np.uint64)
    order = np.argsort(contexts)
    return NgramPartitioner(
        shards,
        contexts[order],
        np.array(list(spread.values()))[order],
        np.zeros(len(order), np.uint8),
    )


def _emit_ngram_counts(
    rows: DataFrame, length: int, codebook: Codebook, routing: NgramPartitioner
) -> DataFrame:
    """Emit each batch's n-gram counts as per-shard messages. Unigram counts come from the aggregated vocabulary."""

    def emit_batch_counts(batch: pa.RecordBatch) -> Iterator[Message]:
        if length == 1:
            codes = codebook.codes(
                batch["word"].fill_null(0).to_numpy().view(np.uint64)
            )
            codes[batch["word"].is_null().to_numpy(zero_copy_only=False)] = (
                _BOUNDARY_TOKEN
            )
            columns, counts = [codes], batch["count"].to_numpy()
        else:
            columns, ngram_indices = _Tokens(batch["text"], codebook).ngrams(length)
            counts = np.bincount(ngram_indices)
        for shard, row_indices in routing.split(columns).items():
            yield Message(
                shard,
                0,
                length,
                pack_arrays(*(column[row_indices] for column in [*columns, counts])),
            )

    return exchange.map_batches(rows, emit_batch_counts)


def _build_shards(
    messages: DataFrame, routing: NgramPartitioner, discount: float, tokens: int
) -> DataFrame:
    """Build each shard's trie, with its `frequent` n-grams and distinct successor counts per hot context (`kinds`).

    An n-gram is frequent if it would fill a quarter of a shard as a context, so there are at most 4 * shards of them.
    """

    def build_shard(inbox: list[Message]) -> Iterator[tuple]:
        columns, counts = _sum_counts_by_key(
            *map(
                np.concatenate,
                zip(*(unpack_arrays(message.payload) for message in inbox)),
            )
        )
        context_starts = run_starts(np.zeros(len(counts), bool), *columns[:-1])
        successor_counts = np.diff(context_starts, append=len(counts))
        context_totals = np.add.reduceat(counts, context_starts)
        lookup_indices = routing.spread([column[context_starts] for column in columns])
        hot_indices = np.flatnonzero(lookup_indices >= 0)
        frequent_indices = np.flatnonzero(counts > tokens / (4 * routing.shards))
        context_totals[hot_indices] = routing.counts[lookup_indices[hot_indices]]
        values = [counts.astype(np.min_scalar_type(counts.max()))]
        if len(columns) > 1:
            values = [
                quantise(
                    (counts - discount) / np.repeat(context_totals, successor_counts)
                ),
                quantise(discount * successor_counts / context_totals),
            ]
        frequent_hashes = combine_hashes(
            [column[frequent_indices] for column in columns], len(frequent_indices)
        )
        yield (
            inbox[0].to,
            zstandard.compress(Trie.build(columns, values), 1),
            list(zip(frequent_hashes.view(np.int64), counts[frequent_indices])),
            list(
                zip(
                    routing.contexts[lookup_indices[hot_indices]].view(np.int64),
                    successor_counts[hot_indices],
                )
            ),
        )

    return exchange.deliver(messages, build_shard, _SHARD_SCHEMA)


def _sum_counts_by_key(
    *columns_and_counts: np.ndarray,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Group by the key columns and return the sorted distinct keys with their summed counts."""
    *columns, counts = columns_and_counts
    keys = columns[0]
    for column in columns[1:]:
        unique_values, value_indices = factorise(column)
        keys = factorise(keys)[1].astype(np.int64) * len(unique_values) + value_indices
    order = np.argsort(keys)
    group_starts = run_starts(keys[order])
    return [column[order[group_starts]] for column in columns], np.add.reduceat(
        counts[order], group_starts
    )


def _with_backoffs(
    routing: NgramPartitioner, tries: DataFrame, discount: float
) -> NgramPartitioner:
    counts_by_context = dict(
        tries.select(F.explode("kinds")).groupBy("key").sum("value").collect()
    )
    successor_counts = np.array(
        [
            counts_by_context.get(context, 0)
            for context in routing.contexts.view(np.int64).tolist()
        ]
    )
    return routing._replace(
        backoffs=quantise(
            np.where(
                successor_counts > 0, discount * successor_counts / routing.counts, 1
            )
        )
    )


def _build_lookup_requests(block: Message, model: NgramModel) -> Iterator[Message]:
    tokens = _Tokens(read_block_rows(block)["text"], model.codebook)
    for length, partitioner in enumerate(model.routings, start=1):
        columns, _ = tokens.ngrams(length)
        for shard, row_indices in partitioner.split(columns).items():
            yield Message(
                shard,
                block.to,
                length,
                pack_arrays(*(column[row_indices] for column in columns)),
            )


def _handle_lookup_requests(inbox: list[Message]) -> Iterator[Message]:
    """Look up unigram counts and higher-order probabilities and back-offs. Shards without a trie send no response."""
    tries = {}
    for message in inbox:
        if message.sender == SELF_TOPIC:
            tries = {message.topic: Trie.mapped(zstandard.decompress(message.payload))}
        elif trie := tries.get(message.topic):
            path = trie.walk(unpack_arrays(message.payload))
            values = map(
                pick, trie.values, reversed(path), _unseen_ngram_values(message.topic)
            )
            yield Message(
                message.sender, message.to, message.topic, pack_arrays(*values)
            )


def _unseen_ngram_values(length: int) -> list[int]:
    """Return defaults for an unseen n-gram: count 0 for unigrams, else quantised probability 0 and back-off 1."""
    return [0] if length == 1 else [len(QUANTISATION_LEVELS) - 1, 0]


def _score_block(inbox: list[Message], model: NgramModel) -> pa.RecordBatch:
    block = read_block_rows(inbox[0])
    responses = {
        (message.topic, message.sender): message.payload for message in inbox[1:]
    }
    tokens = _Tokens(block["text"], model.codebook)

    def get_token_values(length: int) -> np.ndarray:
        columns, ngram_indices = tokens.ngrams(length)
        values = np.repeat(
            np.array(_unseen_ngram_values(length))[:, None], len(columns[0]), axis=1
        )
        partitioner = model.routings[length - 1]
        for shard, row_indices in partitioner.split(columns).items():
            if (length, shard) in responses:
                values[:, row_indices] = unpack_arrays(responses[length, shard])
        if length > 1:
            lookup_indices = partitioner.spread(columns)
            values[1, lookup_indices >= 0] = partitioner.backoffs[
                lookup_indices[lookup_indices >= 0]
            ]
        return values[:, ngram_indices]

    (counts,) = get_token_values(1)
    probabilities = unigram_probabilities = (counts + PSEUDO_COUNT) / (
        model.tokens + PSEUDO_COUNT * (model.kinds + 1)
    )
    for length in range(2, len(model.routings) + 1):
        discounted, backoff = QUANTISATION_LEVELS[get_token_values(length)]
        probabilities = discounted + backoff * probabilities
    terms = {
        "n_known": np.sign(counts),
        "base_score": np.log10(unigram_probabilities),
        "score": np.log10(probabilities),
    }
    sums = {
        name: np.add.reduceat(term, group_offsets(tokens.per_text))
        for name, term in terms.items()
    }
    return pa.record_batch({"key": block["key"], "n_tokens": tokens.per_text, **sums})
