"""Binary codes for vectors, and exact search in Hamming space by multi-index hashing (Norouzi et al. 2012)."""

from typing import NamedTuple

import numpy as np

from worthline.llm.arrays import concat_ranges

SUBSTRING_BITS = 12

_KEYS = np.arange(1 << SUBSTRING_BITS, dtype=np.uint16)


class BinaryEncoder(NamedTuple):
    """Encodes a vector as the sign bits of its rotations. `margin` widens the search radius, in standard deviations."""

    rotations: np.ndarray
    margin: float

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as one row of code substrings."""
        bits = (directions(vectors) @ self.rotations > 0).reshape(
            len(vectors), -1, SUBSTRING_BITS
        )
        return (bits @ (1 << np.arange(SUBSTRING_BITS))).astype(np.uint16)

    def radius(self, cosines: np.ndarray) -> np.ndarray:
        """Return, for each cosine similarity, the Hamming radius covering nearly all vectors at least that similar."""
        mean, std = _hamming_distance_stats(cosines, self.rotations.shape[1])
        return np.minimum(np.ceil(mean + self.margin * std), self.rotations.shape[1])


class MultiIndex(NamedTuple):
    """Codes with one lookup table per substring: `rows` sorted by that substring, and each key's offset in `starts`.

    By the pigeonhole principle, two codes of m substrings that are less than m (r + 1) bits apart have a substring
    that differs in at most r bits.
    """

    codes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray) -> "MultiIndex":
        """Build an index from codes, given as one row of substrings each."""
        counts = np.array(
            [
                np.bincount(substring + 1, minlength=len(_KEYS) + 1)
                for substring in codes.T
            ]
        )
        return cls(
            codes,
            np.argsort(codes.T, axis=1, kind="stable").astype(np.int32),
            counts.cumsum(1, dtype=np.int32),
        )

    def reach(self, bit_flips: int) -> int:
        """Return the Hamming radius that is fully covered after all probes of up to `bit_flips` bits."""
        return self.codes.shape[1] * (bit_flips + 1) - 1

    def probe(self, queries: np.ndarray, bit_flips: int) -> np.ndarray:
        """Return a mask per query code of the rows with a substring exactly `bit_flips` bits from the query's."""
        flip_masks = _KEYS[np.bitwise_count(_KEYS) == bit_flips]
        is_match = np.zeros((len(queries), len(self.codes)), bool)
        for substrings, rows, starts in zip(queries.T, self.rows, self.starts):
            keys = substrings[:, None] ^ flip_masks
            bucket_sizes = np.diff(starts)[keys]
            query_offsets = np.repeat(
                np.arange(len(queries)) * len(self.codes), bucket_sizes.sum(axis=1)
            )
            is_match.ravel()[
                query_offsets
                + rows[concat_ranges(starts[keys].ravel(), bucket_sizes.ravel())]
            ] = True
        return is_match

    def distances(
        self, queries: np.ndarray, query_indices: np.ndarray, row_indices: np.ndarray
    ) -> np.ndarray:
        """Return the elementwise Hamming distances between `queries[query_indices]` and `codes[row_indices]`."""
        distances = np.zeros(len(row_indices), np.uint16)
        for code_words, query_words in zip(
            _to_uint64_words(self.codes), _to_uint64_words(queries)
        ):
            distances += np.bitwise_count(
                code_words[row_indices] ^ query_words[query_indices]
            )
        return distances


def lengths(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norms of non-zero vectors, rescaling first to avoid overflow and underflow."""
    scale = np.abs(vectors).max(axis=1)
    return scale * np.linalg.norm(vectors / scale[:, None], axis=1)


def directions(vectors: np.ndarray) -> np.ndarray:
    """Normalize non-zero vectors to unit length."""
    return vectors / lengths(vectors)[:, None]


def fit_encoder(
    sample: np.ndarray, num_substrings: int, recall: float, seed: int = 0
) -> BinaryEncoder:
    """Fit enough rotations to cover the code length, using iterative quantization (Gong and Lazebnik 2011).

    The margin is calibrated on the sample to achieve `recall` on each vector's ten nearest neighbours, with a
    minimum of two standard deviations.
    """
    normalized = directions(sample)
    num_bits = num_substrings * SUBSTRING_BITS
    rng, rotations = np.random.default_rng(seed), []
    for offset in range(0, num_bits, normalized.shape[1]):
        rotation = np.linalg.qr(
            rng.normal(
                size=(normalized.shape[1], min(normalized.shape[1], num_bits - offset))
            )
        )[0]
        for _ in range(20):
            u, _, vh = np.linalg.svd(
                normalized.T @ np.sign(normalized @ rotation) + rotation,
                full_matrices=False,
            )
            rotation = u @ vh
        rotations.append(rotation)
    encoder = BinaryEncoder(np.hstack(rotations), 2.0)
    codes = encoder.encode(normalized)
    cosines = normalized[:500] @ normalized.T
    nearest = np.argsort(-cosines, axis=1)[:, :11]
    mean, std = _hamming_distance_stats(
        np.take_along_axis(cosines, nearest, 1), num_bits
    )
    z_scores = (
        np.bitwise_count(codes[:500, None] ^ codes[nearest]).sum(axis=2) - mean
    ) / std
    return encoder._replace(
        margin=max(encoder.margin, float(np.quantile(z_scores, recall)))
    )


def _hamming_distance_stats(
    cosines: np.ndarray, num_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Hamming distance's mean and standard deviation if each bit differs with probability angle / pi."""
    flip_prob = np.arccos(np.clip(cosines, -1, 1)) / np.pi
    capped_prob = np.minimum(flip_prob, 0.5)
    return num_bits * flip_prob, np.sqrt(num_bits * capped_prob * (1 - capped_prob) + 1)


def _to_uint64_words(codes: np.ndarray) -> np.ndarray:
    """Pack codes into 64-bit words, with one row per word position."""
    return np.ascontiguousarray(
        np.pad(codes, ((0, 0), (0, -codes.shape[1] % 4))).view(np.uint64).T
    )
