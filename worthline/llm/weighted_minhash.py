"""Improved consistent weighted sampling (Ioffe 2010).

The probability that two weighted sets produce the same sample equals their weighted Jaccard similarity: the sum
of the element-wise minimum weights divided by the sum of the element-wise maximum weights.
"""

from functools import cached_property

import numpy as np

from worthline.llm.arrays import mix64

# Each element's hash selects two precomputed rows of random values, which is far cheaper than generating them.
_TABLE_BITS = 13

_ELEMENTS_PER_BATCH = 512


class WeightedSampler:
    """Draws a fixed number of independent consistent samples from any weighted set."""

    def __init__(self, num_samples: int, seed: int = 0):
        self._samples, self._seed = num_samples, seed

    @cached_property
    def _tables(self) -> list[np.ndarray]:
        """Lookup tables of quantisation steps, phases and log costs, built lazily in the process that uses them."""
        rng = np.random.default_rng(self._seed)
        shape = (1 << _TABLE_BITS, self._samples)
        tables = (
            rng.gamma(2, size=shape),
            rng.random(shape),
            np.log(rng.gamma(2, size=shape)),
        )
        return [table.astype(np.float32) for table in tables]

    def sample(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the signature: one hash per sample of the selected element and its quantised log weight.

        Elements must be well-mixed 64-bit hashes, and weights must be positive.
        """
        sample_ids, (step_table, phase_table, log_cost_table) = (
            np.arange(self._samples),
            self._tables,
        )
        min_costs = np.full(len(sample_ids), np.inf, np.float32)
        signature = np.zeros(len(sample_ids), np.uint64)
        log_weights = np.log(weights, dtype=np.float32)[:, None]
        for start in range(0, len(elements), _ELEMENTS_PER_BATCH):
            batch = slice(start, start + _ELEMENTS_PER_BATCH)
            grid_rows, cost_rows = (
                (elements[batch] >> shift & (1 << _TABLE_BITS) - 1).astype(np.intp)
                for shift in (8, 32)
            )
            steps = step_table[grid_rows]
            phases = phase_table[grid_rows]
            quantised = np.floor(log_weights[batch] / steps + phases)
            costs = log_cost_table[cost_rows] - steps * (quantised - phases + 1)
            best_rows = costs.argmin(axis=0)
            improved = costs[best_rows, sample_ids] < min_costs
            candidates = elements[batch][best_rows] + quantised[
                best_rows, sample_ids
            ].astype(np.int64).view(np.uint64)
            min_costs[improved], signature[improved] = (
                costs[best_rows, sample_ids][improved],
                candidates[improved],
            )
        return mix64(signature)


def band_keys(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each equal-sized LSH band of the signature to a signed 64-bit key. Different bands share no key."""
    salted_hashes = mix64(signature + np.arange(len(signature), dtype=np.uint64))
    return salted_hashes.reshape(num_bands, -1).sum(axis=1).view(np.int64)
