"""Document fingerprinting with one-permutation MinHash, implemented as native column expressions.

Each shingle is hashed once, and the top bits of the hash select its bin (Li, Owen and Zhang, 2012).
Empty bins are filled from non-empty ones by optimal densification (Shrivastava, 2017). Only the low bits
of each bin are stored, and the similarity estimate corrects for random collisions (Li and König, 2010).
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.llm.expressions import SHINGLE_WORDS, bind, shingle_hashes

# With this many probes per bin, the miss probability is only e^-16, even with a single non-empty bin.
_PROBES_PER_BIN = 16
_NESTING = 4


@dataclass(frozen=True)
class OnePermutationMinHash:
    """MinHash fingerprints with ``bins`` values of ``bits`` bits each, packed into 64-bit words.

    Fingerprints are comparable only if they were computed with the same settings.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = SHINGLE_WORDS

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8, 16, 32):
            raise ValueError("bits must be a power of two up to 32")
        if self.bins.bit_count() != 1 or self.bins * self.bits < 64:
            raise ValueError(
                "bins must be a power of two that fills at least one 64-bit word"
            )

    def fingerprint(self, text: Column) -> Column:
        """Compute the fingerprint of the full text as an array of longs.

        Case and spacing are ignored. Text shorter than a shingle is treated as one shingle, and null,
        empty and blank texts have the same fingerprint.
        """
        hashes = shingle_hashes(F.coalesce(text, F.lit("")), self.shingle_words)
        return bind(bind(self._bin_minima(hashes), self._densify), self._pack)

    def similarity(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts' shingles from their fingerprints."""
        lowest_bits = sum(1 << offset for offset in range(0, 64, self.bits))
        mask = F.lit(-1 if self.bits == 1 else lowest_bits).cast("long")

        def count_mismatches(a: Column, b: Column) -> Column:
            shifted = [
                F.shiftrightunsigned(a.bitwiseXOR(b), shift)
                for shift in range(self.bits)
            ]
            return F.bit_count(
                reduce(lambda acc, x: acc.bitwiseOR(x), shifted).bitwiseAND(mask)
            )

        mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatches), F.lit(0), lambda acc, x: acc + x
        )
        expected_random_mismatches = self.bins * (1 - 2.0**-self.bits)
        return F.greatest(1 - mismatches / expected_random_mismatches, F.lit(0.0))

    def _bin_minima(self, hashes: Column) -> Column:
        """Return the minimum hash in each bin, or null for empty bins.

        Each bin's maximum possible value is added as a sentinel so every bin appears in the sorted array.
        """
        shift = 65 - self.bins.bit_length()
        low_mask = (1 << shift) - 1
        bin_ids = F.sequence(
            F.lit(-self.bins // 2).cast("long"), F.lit(self.bins // 2 - 1)
        )
        sentinels = F.transform(
            bin_ids, lambda bin_id: F.shiftleft(bin_id, shift).bitwiseOR(low_mask)
        )

        def take_first_per_bin(sorted_hashes: Column) -> Column:
            return F.filter(
                sorted_hashes,
                lambda value, i: (i == 0)
                | (
                    F.shiftright(value, shift)
                    != F.shiftright(F.get(sorted_hashes, i - 1), shift)
                ),
            )

        minima = bind(F.sort_array(F.concat(hashes, sentinels)), take_first_per_bin)
        return F.transform(
            minima, lambda value: F.when(value.bitwiseAND(low_mask) != low_mask, value)
        )

    def _densify(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its pseudorandom probe sequence.

        A fold cannot exit early, so probes are nested in short folds that are skipped after a hit.
        A single non-empty bin needs the most probes but always gives the same result, so probing is skipped.
        """
        steps = F.sequence(
            F.lit(1), F.lit(math.ceil((_PROBES_PER_BIN * self.bins) ** (1 / _NESTING)))
        )
        null_hash = F.lit(None).cast("long")

        def probe(bin_id: Column, *path: Column) -> Column:
            if len(path) == _NESTING:
                return minima[F.xxhash64(bin_id, *path).bitwiseAND(self.bins - 1)]
            return F.aggregate(
                steps,
                null_hash,
                lambda hit, step: F.coalesce(hit, probe(bin_id, *path, step)),
            )

        min_hash = F.array_min(minima)
        filled = F.transform(
            minima, lambda value, bin_id: F.coalesce(value, probe(bin_id), min_hash)
        )
        return F.when(
            min_hash == F.array_max(minima), F.array_repeat(min_hash, self.bins)
        ).otherwise(filled)

    def _pack(self, values: Column) -> Column:
        bins_per_word = 64 // self.bits

        def pack_bin(word: Column, bin_id: Column) -> Column:
            # Salt with the bin id so that a value copied into many bins collides independently in each.
            low_bits = F.xxhash64(values[bin_id], bin_id).bitwiseAND(
                (1 << self.bits) - 1
            )
            return F.shiftleft(word, self.bits).bitwiseOR(low_bits)

        return F.transform(
            F.sequence(F.lit(0), F.lit(self.bins - 1), F.lit(bins_per_word)),
            lambda i: F.aggregate(
                F.sequence(i, i + bins_per_word - 1), F.lit(0).cast("long"), pack_bin
            ),
        )


def fingerprint_documents(
    docs: DataFrame, minhash: OnePermutationMinHash = OnePermutationMinHash()
) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``, replacing any existing column of that name.

    Rows are processed independently, without a shuffle. Duplicate rows are kept, other columns may be
    null, and empty input produces empty output.
    """
    return docs.withColumn("fingerprint", minhash.fingerprint(F.col("text")))


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return F.lower(
        F.array_join(F.transform(fingerprint, lambda w: F.lpad(F.hex(w), 16, "0")), "")
    )
