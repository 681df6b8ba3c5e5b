"""A blocked Bloom filter (Putze, Sanders and Singler, 2007) implemented with aggregations and joins.

Each key sets one bit in each of the eight words of one block, so a probe needs a single lookup. The
filter is sized by its key count and broadcast in shards of consecutive blocks.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import batched
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.sources.scratch import materialize

BITS_PER_KEY = 12
BLOCK_WORDS = 8
# Each shard is a 32 MiB bit array, enough for about 22 million keys.
SHARD_BLOCKS = 1 << 19
# Maximum number of shards held by a task. Each additional batch of shards rescans the input.
SHARDS_PER_READ = 8


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A filter of ``block_count`` blocks, storing the non-empty ones as ``(block, bits)`` rows."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def of(
        cls, keys: DataFrame, bits_per_key: float = BITS_PER_KEY
    ) -> "BlockedBloomFilter":
        """Build a filter from the ``key`` column; bits are aggregated map-side before the shuffle."""
        count = int(keys.count() * bits_per_key) // (64 * BLOCK_WORDS) + 1
        words = [F.bit_or(_word_bit_mask(i)) for i in range(BLOCK_WORDS)]
        blocks = keys.groupBy(_block_index(count).alias("block")).agg(
            F.array(*words).alias("bits")
        )
        return cls(
            materialize(blocks, "bloom-blocks") if count > SHARD_BLOCKS else blocks,
            count,
        )

    def probe(self, rows: DataFrame) -> DataFrame:
        """Add ``possible_hit``, which is true for every ``key`` in the filter and some false positives."""
        shard_batches = batched(
            range(0, self.block_count, SHARD_BLOCKS), SHARDS_PER_READ
        )
        return reduce(
            DataFrame.union,
            [self._probe_shards(rows, starts) for starts in shard_batches],
        )

    def _probe_shards(
        self, rows: DataFrame, shard_starts: tuple[int, ...]
    ) -> DataFrame:
        """Probe the rows whose keys hash to the shards starting at the given block indices."""
        block = _block_index(self.block_count)
        last_block = shard_starts[-1] + SHARD_BLOCKS - 1
        covers_all_blocks = shard_starts[0] == 0 and last_block >= self.block_count - 1
        probed = (
            rows
            if covers_all_blocks
            else rows.filter(block.between(shard_starts[0], last_block))
        )
        for start in shard_starts:
            shard = self.blocks.filter(
                F.col("block").between(start, start + SHARD_BLOCKS - 1)
            )
            shard = F.broadcast(shard.toDF(f"block_{start}", f"bits_{start}"))
            probed = probed.join(shard, block == F.col(f"block_{start}"), "left")
        bits = F.coalesce(*[f"bits_{start}" for start in shard_starts])
        bit_checks = [
            bits[i].bitwiseAND(_word_bit_mask(i)) != 0 for i in range(BLOCK_WORDS)
        ]
        is_hit = reduce(and_, bit_checks, F.col("key").isNotNull() & bits.isNotNull())
        return probed.select(*rows.columns, is_hit.alias("possible_hit"))


def _block_index(count: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(count))


def _word_bit_mask(word_index: int) -> Column:
    bit_index = F.shiftrightunsigned(
        F.xxhash64(F.xxhash64("key")), 6 * word_index
    ).bitwiseAND(63)
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index.cast("int"))
