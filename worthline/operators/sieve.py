"""Bloom filter for pruning rows that a join or aggregation does not need before they are shuffled."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worthline.sources.scratch import Scratch

# Cap on 64-bit words, so a filter can always be broadcast. Adding more values only raises the false positive rate.
MOST_WORDS = 1 << 20

# Mask of the four bits that a hash sets in its word. `shiftleft` uses only the low six bits of the shift amount.
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftrightunsigned(_sieved, {bit})))"
    for bit in (40, 46, 52, 58)
)


@dataclass(frozen=True)
class BloomFilter:
    """A null-safe Bloom filter keyed on `columns`. Rows with equal keys always get the same result."""

    words: DataFrame
    columns: Sequence[str]

    @classmethod
    def of_hashes(cls, hashes: DataFrame, columns: Sequence[str]) -> Self:
        """Build a filter from a single-column DataFrame of the keys' `xxhash64` values."""
        by_word = hashes.toDF("_sieved").groupBy(
            F.pmod("_sieved", F.lit(MOST_WORDS)).alias("_word")
        )
        return cls(by_word.agg(F.expr(f"bit_or({_BIT_MASK_SQL}) AS _bits")), columns)

    @classmethod
    def of_repeats(
        cls, rows: DataFrame, columns: Sequence[str], scratch: Scratch
    ) -> Self:
        """Build and stage a filter of the duplicate keys in `rows`. Finding them shuffles one hash per row."""
        duplicate_hashes = (
            rows.groupBy(F.xxhash64(*columns)).count().filter("count > 1").drop("count")
        )
        return cls(
            scratch.stage(cls.of_hashes(duplicate_hashes, columns).words), columns
        )

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives. An exact check must follow."""
        return self._sift(rows, "left_semi")

    def ruled_out(self, rows: DataFrame) -> DataFrame:
        """Return the complement of `candidates`: rows whose key is definitely not in the filter."""
        return self._sift(rows, "left_anti")

    def _sift(self, rows: DataFrame, how: str) -> DataFrame:
        might_contain = F.expr(
            f"pmod(_sieved, {MOST_WORDS}) = _word AND (({_BIT_MASK_SQL}) & ~_bits) = 0"
        )
        hashed = rows.withColumn("_sieved", F.xxhash64(*self.columns))
        return hashed.join(F.broadcast(self.words), might_contain, how).drop("_sieved")
