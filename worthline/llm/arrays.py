"""Vectorised text and integer operations that avoid per-word Python loops in tasks."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


class Spans(NamedTuple):
    """Ordered byte ranges in a `Texts` buffer, with the number of spans per text."""

    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each span."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)


class Texts(NamedTuple):
    """UTF-8 texts in one buffer, each followed by a line feed. Text i starts at `offsets[i]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build a buffer from an Arrow column, treating nulls as empty strings."""
        column = column.cast(pa.large_string()).fill_null("")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        return cls(
            np.insert(data, offsets[1:], ord("\n")), offsets + np.arange(len(offsets))
        )

    def between(self, first: str, last: str) -> np.ndarray:
        """Return a mask of the bytes within an inclusive range of ASCII characters."""
        return self.data - np.uint8(ord(first)) <= ord(last) - ord(first)

    def is_space(self) -> np.ndarray:
        """Return a mask of the ASCII whitespace bytes."""
        return (self.data == ord(" ")) | self.between("\t", "\r")

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes where `mask` is true. The mask must be false for line feeds."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return Spans(starts, ends, np.diff(np.searchsorted(starts, self.offsets)))

    def words(self) -> Spans:
        """Return the spans of words delimited by ASCII whitespace."""
        return self.runs(~self.is_space())

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes in each text where `mask` is true."""
        return np.add.reduceat(mask, self.offsets[:-1], dtype=np.uint32).astype(
            np.int64
        )

    def heads(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to the first eight bytes of each non-empty span as a little-endian integer."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        sliding_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        unused_bits = (64 - 8 * np.minimum(lengths, 8)).astype(np.uint64)
        return sliding_windows[starts] << unused_bits >> unused_bits

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each span."""
        lengths = spans.ends - spans.starts
        hashes = (
            mix64(self.heads(spans.starts, lengths))
            + lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        long_spans = np.flatnonzero(lengths > 8)
        if len(long_spans):
            chunk_counts = (lengths[long_spans] - 1) // 8
            span_indices = np.repeat(long_spans, chunk_counts)
            chunk_offsets = 8 * (1 + positions_in_group(chunk_counts))
            chunks = self.heads(
                spans.starts[span_indices] + chunk_offsets,
                lengths[span_indices] - chunk_offsets,
            )
            hashes[long_spans] += np.add.reduceat(
                mix64(mix64(chunks) + chunk_offsets.astype(np.uint64)),
                group_offsets(chunk_counts),
            )
        return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def combine_hashes(columns: list[np.ndarray], num_rows: int) -> np.ndarray:
    """Combine unsigned 64-bit columns into one hash per row. The result depends on column order."""
    hashes = np.zeros(num_rows, np.uint64)
    for column in columns:
        hashes = mix64((hashes + GOLDEN_GAMMA) ^ column)
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` values, indexed by the window's start position."""
    num_windows = max(len(hashes) - width + 1, 0)
    return combine_hashes(
        [hashes[shift : shift + num_windows] for shift in range(width)], num_windows
    )


def group_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups with the given lengths."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - group_offsets(lengths), lengths
    )


def positions_in_group(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its group, for consecutive groups with the given lengths."""
    return concat_ranges(0, lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def factorise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct values and inverse indices. Dictionary-encodes first, since most values repeat."""
    encoded = pa.array(values).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    order = np.argsort(distinct)
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    return distinct[order], ranks[encoded.indices.to_numpy()]


def find_in_sorted(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or -1 if it is not found."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return np.where(sorted_array[indices] == values, indices, -1)


def pick(values: np.ndarray, places: np.ndarray, default) -> np.ndarray:
    """Return the values at the indices in `places`, using `default` where the index is -1."""
    return np.append(values, np.array(default, values.dtype))[places]


def slice_by_bytes(
    batch: pa.Array | pa.RecordBatch, max_bytes: int
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Yield consecutive slices of at most `max_bytes` bytes. An oversized row is yielded intact as its own slice."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from slice_by_bytes(batch.slice(0, len(batch) // 2), max_bytes)
        yield from slice_by_bytes(batch.slice(len(batch) // 2), max_bytes)
    elif len(batch):
        yield batch
