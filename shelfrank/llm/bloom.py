"""A blocked Bloom filter (Putze, Sanders and Singler, 2007), built and probed as a Spark DataFrame."""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.workspace import materialize

# A block is one cache line: eight 64-bit lanes. A key sets one bit in each lane of one block.
_LANES = tuple(f"bloom_lane_{i}" for i in range(8))
_BLOCK_BITS = 64 * len(_LANES)


@dataclass(frozen=True)
class BloomSize:
    """Filter size: ``bits_per_key``, capped at ``max_bytes``. Hitting the cap only raises the false positive rate."""

    bits_per_key: int = 32
    max_bytes: int = 64 << 20


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter of ``n_blocks`` blocks, with the non-empty ones stored in a materialized DataFrame."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, rows: DataFrame, key_col: str, size: BloomSize = BloomSize()
    ) -> BlockedBloomFilter:
        """Build a filter from a materialized DataFrame's keys. Bits are aggregated map-side before the shuffle."""
        n_bits = min(rows.count() * size.bits_per_key, 8 * size.max_bytes)
        n_blocks = max(1, math.ceil(n_bits / _BLOCK_BITS))
        lane_aggs = (
            F.bit_or(mask).alias(lane) for lane, mask in _lane_masks(key_col).items()
        )
        return cls(
            materialize(
                rows.groupBy(_block_index(key_col, n_blocks).alias("bloom_block")).agg(
                    *lane_aggs
                )
            ),
            n_blocks,
        )

    def probe(self, rows: DataFrame, key_col: str) -> DataFrame:
        """Add a ``possible`` column, true for all inserted keys and a few false positives. Requires no shuffle."""
        # The broadcast size is bounded by ``BloomSize.max_bytes``.
        joined_df = rows.join(
            F.broadcast(self.blocks),
            _block_index(key_col, self.n_blocks) == F.col("bloom_block"),
            "left",
        )
        all_bits_set = reduce(
            operator.and_,
            (
                F.col(lane).bitwiseAND(mask) != 0
                for lane, mask in _lane_masks(key_col).items()
            ),
        )
        return joined_df.withColumn(
            "possible", F.coalesce(all_bits_set, F.lit(False))
        ).drop("bloom_block", *_LANES)


def _block_index(key_col: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key_col), F.lit(n_blocks))


def _lane_masks(key_col: str) -> dict[str, Column]:
    """Return a single-bit mask for each lane, derived from six bits of a second hash."""
    return {
        lane: F.expr(
            f"shiftleft(1L, int(shiftright(xxhash64({key_col}, 1), {6 * i}) & 63))"
        )
        for i, lane in enumerate(_LANES)
    }
