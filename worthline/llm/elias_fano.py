"""Elias-Fano sequences and an n-gram trie built on them (Pibiri and Venturini 2017).

Both support vectorised lookups directly on the compressed representation.
"""

import mmap
from functools import cached_property

import numpy as np

from worthline.llm.arrays import factorise, find_in_sorted, run_starts

# For each byte value, the positions of its set bits in order, followed by those of its unset bits.
_BIT_POSITIONS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
).astype(np.uint8)


class _SelectIndex:
    """Select index over a bit vector: finds the position of the k-th set bit."""

    def __init__(self, bits: np.ndarray):
        self._bits = bits
        self._before = np.concatenate(
            [[0], np.bitwise_count(bits).cumsum(dtype=np.int64)]
        )

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        byte_indices = np.searchsorted(self._before, ranks, side="right") - 1
        return (
            8 * byte_indices
            + _BIT_POSITIONS[
                self._bits[byte_indices], ranks - self._before[byte_indices]
            ]
        )


class EliasFano:
    """Stores n sorted integers below u in about 2 + log2(u / n) bits each: low bits verbatim, high bits in unary."""

    def __init__(self, header: np.ndarray, low_bits: np.ndarray, high_bits: np.ndarray):
        """Wrap the arrays returned by `encode` without copying them."""
        self._width, self._top = header.tolist()
        self._low_words = np.ndarray(len(low_bits) - 7, "<i8", low_bits, strides=(1,))
        self._highs = high_bits

    @staticmethod
    def encode(values: np.ndarray) -> list[np.ndarray]:
        """Encode one or more sorted integers from 0 to 2**56."""
        width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        value_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
        low_bits = np.packbits(
            np.unpackbits(value_bytes, axis=1, count=width, bitorder="little"),
            bitorder="little",
        )
        max_high = int(values[-1]) >> width
        unary = np.zeros(len(values) + max_high + 3, bool)
        unary[(values >> width) + np.arange(1, len(values) + 1)] = True
        return [
            np.array([width, max_high]),
            np.append(low_bits, np.zeros(8, np.uint8)),
            np.packbits(unary, bitorder="little"),
        ]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (self._ones[positions] - positions - 1) << self._width | self._low(
            positions
        )

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the first element >= each value, and whether it is an exact match.

        The high bits identify a bucket of elements, so only that bucket's low bits need a binary search.
        """
        high = np.minimum(values >> self._width, self._top + 1)
        low = values & (1 << self._width) - 1
        left = self._zeros[high] - high
        bucket_end = self._zeros[high + 1] - high - 1
        right = bucket_end.copy()
        active = np.flatnonzero(left < bucket_end)
        while len(active):
            middle = (left[active] + right[active]) >> 1
            is_less = self._low(middle) < low[active]
            left[active[is_less]] = middle[is_less] + 1
            right[active[~is_less]] = middle[~is_less]
            active = active[left[active] < right[active]]
        return left, (left < bucket_end) & (self._low(left) == low)

    @cached_property
    def _ones(self) -> _SelectIndex:
        return _SelectIndex(self._highs)

    @cached_property
    def _zeros(self) -> _SelectIndex:
        return _SelectIndex(~self._highs)

    def _low(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self._width
        return (
            self._low_words[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self._width) - 1
        )


class Trie:
    """A trie of distinct fixed-length n-grams, with one level per word and `values` arrays for the nodes.

    Each level has two Elias-Fano sequences: pointers to each parent's first child, and the children's word
    ids, each offset by the last element before its parent's range so that the whole level is sorted. Looking up
    a child is then a successor query for its word id plus that offset.
    """

    def __init__(self, buffer):
        """Load the output of `build` from any buffer, such as a memory-mapped file, without copying or decoding it."""
        self._vocabulary, depth, *arrays = _deserialize_arrays(buffer)
        sequences = [EliasFano(*arrays[i : i + 3]) for i in range(0, 6 * depth[0], 3)]
        self._levels = list(zip(sequences[::2], sequences[1::2]))
        self.values = arrays[6 * depth[0] :]

    @classmethod
    def mapped(cls, buffer: bytes) -> "Trie":
        """Load a serialized trie into an anonymous memory map, whose pages return to the OS when the trie is freed."""
        memory_map = mmap.mmap(-1, len(buffer))
        memory_map.write(buffer)
        return cls(memory_map)

    @staticmethod
    def build(columns: list[np.ndarray], values: list[np.ndarray]) -> bytes:
        """Build a serialized trie from one or more sorted, distinct rows. Nodes are numbered per level in row order."""
        vocabulary, word_ids = factorise(np.concatenate(columns))
        arrays = [vocabulary, np.array([len(columns)])]
        parents = np.zeros(1, np.int64)
        for depth, column in enumerate(np.split(word_ids, len(columns)), start=1):
            nodes = run_starts(*columns[:depth])
            pointers = np.append(np.searchsorted(nodes, parents), len(nodes))
            words = column[nodes].astype(np.int64) + 1
            gaps = np.diff(words, prepend=0)
            gaps[pointers[:-1]] = words[pointers[:-1]]
            arrays += [
                *EliasFano.encode(pointers),
                *EliasFano.encode(np.append(0, gaps.cumsum())),
            ]
            parents = nodes
        return _serialize_arrays(arrays + values)

    def walk(self, columns: list[np.ndarray]) -> list[np.ndarray]:
        """Return each row's node at the root and at every level, or -1 if absent. Sorted rows share prefix lookups."""
        path = [np.zeros(len(columns[0]), np.int64)]
        for (pointers, words), column in zip(self._levels, columns):
            starts = run_starts(path[-1], column)
            parents = path[-1][starts]
            word_ids = find_in_sorted(self._vocabulary, column[starts])
            active = np.flatnonzero((parents >= 0) & (word_ids >= 0))
            begin = pointers[parents[active]]
            end = pointers[parents[active] + 1]
            position, is_equal = words.successor(words[begin] + word_ids[active] + 1)
            children = np.full(len(starts), -1)
            children[active] = np.where(is_equal & (position <= end), position - 1, -1)
            path.append(np.repeat(children, np.diff(starts, append=len(column))))
        return path


def _serialize_arrays(arrays: list[np.ndarray]) -> bytes:
    """Serialize arrays as a header (array count, then each dtype and length) followed by data, all 8-byte aligned."""
    header = np.array(
        [
            len(arrays),
            *[
                field
                for array in arrays
                for field in (ord(array.dtype.char), len(array))
            ],
        ],
        "<i8",
    )
    return b"".join(
        array.tobytes() + bytes(-array.nbytes % 8) for array in [header, *arrays]
    )


def _deserialize_arrays(buffer) -> list[np.ndarray]:
    num_arrays = int(np.frombuffer(buffer, "<i8", 1)[0])
    arrays, offset = [], 8 + 16 * num_arrays
    for dtype_code, length in (
        np.frombuffer(buffer, "<i8", 2 * num_arrays, 8).reshape(-1, 2).tolist()
    ):
        arrays.append(np.frombuffer(buffer, chr(dtype_code), length, offset))
        offset += arrays[-1].nbytes + -arrays[-1].nbytes % 8
    return arrays
