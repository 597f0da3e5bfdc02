"""Byte-level BPE encoding and decoding with tiktoken, from a local rank file."""

import base64
import heapq
import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worthline.llm.frames import with_computed_columns, as_text

RANK_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern. Bytes merge only within a piece: a contraction, word, number, punctuation or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches always end at a piece boundary, whatever follows, so splitting a text there does not change its encoding.
_SAFE_SPLIT_PATTERN = r"\S(?=[ \t\r\n])|[A-Za-z](?=[!-@])"


class Tokenizer:
    """A BPE tokenizer backed by a rank file, which is read once on the driver and serialized with the tasks."""

    def __init__(self, rank_file: str | None = None, part_chars: int = 8192):
        """`rank_file` defaults to `RANK_FILE` in the directory set by the TOKENIZER_DIR environment variable."""
        self._rank_lines = Path(
            rank_file or Path(os.environ["TOKENIZER_DIR"], RANK_FILE)
        ).read_bytes()
        self._part_chars = part_chars

    def __getstate__(self) -> dict:
        return {"_rank_lines": self._rank_lines, "_part_chars": self._part_chars}

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        """Mapping from token bytes to token id, which is also the token's merge rank."""
        lines = map(bytes.split, filter(None, self._rank_lines.splitlines()))
        return {base64.b64decode(token): int(rank) for token, rank in lines}

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode a text of any length as little-endian uint32 token ids."""
        return np.concatenate(
            [self._encode_part(chunk) for chunk in self._parts(text)], dtype="<u4"
        )

    def decode(self, ids: np.ndarray) -> bytes | None:
        """Decode token ids to bytes, which may contain partial characters. Return None if any id is unknown."""
        try:
            return self._encoding.decode_bytes(ids.tolist())
        except (KeyError, OverflowError):
            return None

    def _parts(self, text: str) -> Iterator[str]:
        start = 0
        while len(text) - start > self._part_chars:
            boundary = regex.search(
                _SAFE_SPLIT_PATTERN, text, pos=start + self._part_chars - 1
            )
            if not boundary:
                break
            yield text[start : boundary.end()]
            start = boundary.end()
        yield text[start:]

    def _encode_part(self, chunk: str) -> np.ndarray:
        if len(chunk) <= 2 * self._part_chars:
            return self._encoding.encode_to_numpy(chunk, disallowed_special=())
        # On a very long piece, tiktoken takes quadratic time and its regex engine overflows the stack.
        ids = []
        for piece in regex.findall(SPLIT_PATTERN, chunk):
            is_short = len(piece) <= self._part_chars
            ids += (
                self._encoding.encode_ordinary(piece)
                if is_short
                else _merge_by_heap(piece.encode(), self.ranks)
            )
        return np.array(ids, "<u4")


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    text_col: str = "text",
    packed: bool = False,
    verify: bool = False,
) -> DataFrame:
    """Tokenize each text in full and add `token_ids` and `n_tokens`, without a shuffle.

    The ids are an array or, with `packed`, a binary value of little-endian uint32s, the format training loaders
    read. There are no special tokens. Null or empty texts produce no ids, duplicate rows are preserved, and existing
    columns with the output names are replaced. With `verify`, the ids are decoded immediately and a `round_trip`
    column reports whether the result matches the original bytes.
    """

    def encode_batch(batch: pa.Array) -> dict:
        texts = batch.to_pylist()
        token_ids = list(map(tokenizer.encode, texts))
        return {
            "token_ids": [
                ids.tobytes() if packed else ids.view("<i4") for ids in token_ids
            ],
            "n_tokens": list(map(len, token_ids)),
            "round_trip": verify
            and [
                tokenizer.decode(ids) == text.encode()
                for ids, text in zip(token_ids, texts)
            ],
        }

    output_schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    return with_computed_columns(
        docs,
        as_text(text_col),
        encode_batch,
        f"{output_schema}, round_trip boolean" if verify else output_schema,
    )


def decode(
    df: DataFrame, tokenizer: Tokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids, in either format produced by `encode`, to raw bytes in a new or replaced `decoded` column.

    The result is null if the ids are null or truncated, or if any id is null or not in the vocabulary.
    """

    def decode_value(value: pa.Scalar) -> bytes | None:
        if not value.is_valid:
            return None
        if isinstance(value, pa.BinaryScalar):
            buffer = value.as_buffer()
            return (
                None
                if buffer.size % 4
                else tokenizer.decode(np.frombuffer(buffer, "<u4"))
            )
        return (
            None
            if value.values.null_count
            else tokenizer.decode(value.values.to_numpy())
        )

    return with_computed_columns(
        df,
        F.col(ids_col),
        lambda batch: {"decoded": [decode_value(value) for value in batch]},
        "decoded binary",
    )


def _merge_by_heap(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the lowest-ranked adjacent pair, leftmost first, until no merges remain. Runs in O(n log n)."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    token_ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = []

    def push_pair(start: int) -> None:
        if (
            start >= 0
            and (middle := token_ends[start]) < size
            and (pair := piece[start : token_ends[middle]]) in ranks
        ):
            heapq.heappush(heap, (ranks[pair], start, middle, token_ends[middle]))

    for start in range(size):
        push_pair(start)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if token_ends[start] == middle and token_ends[middle] == end:
            token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
            push_pair(prev_starts[start])
            push_pair(start)
    return [ranks[piece[start:end]] for start, end in enumerate(token_ends) if end]
