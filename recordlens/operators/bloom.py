"""A blocked Bloom filter for pruning unmatched rows before a shuffle.

The filter is a table of blocks of eight 64-bit words. Each key hashes to one block and to one bit
in each of its words. Building therefore takes a single aggregation, a membership test makes eight
probes with a single lookup, and both run in generated code (Putze, Sanders and Singler, Cache-,
Hash- and Space-Efficient Bloom Filters, 2007).
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlens.sources.scratch import checkpoint

MAX_BYTES_CONF = "spark.recordlens.bloomFilter.maxBytes"

_DEFAULT_MAX_BYTES = 2**26
_WORD_COLUMNS = [f"_word_{i}" for i in range(8)]
_BLOCK_BYTES = 8 * len(_WORD_COLUMNS)
# The false positive rate is 0.1% at the target load and 3% at the maximum load.
_KEYS_PER_BLOCK, _MOST_KEYS_PER_BLOCK = 32, 64
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BloomFilter:
    """An approximate set of a table's keys, using two bytes per key.

    The filter is broadcast, so its size is capped by the session's ``MAX_BYTES_CONF`` (64 MB by
    default). With more keys than the cap has bytes, no filter is built and every row may match.

    Attributes:
        size: The number of blocks.
        blocks: The non-empty blocks, or None if no filter was built.
    """

    size: int
    blocks: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], key_count: int | None = None
    ) -> Self:
        """Build a filter on the key columns, sized for ``key_count`` keys (default: row count)."""
        key_count = df.count() if key_count is None else key_count
        max_bytes = int(
            df.sparkSession.conf.get(MAX_BYTES_CONF, str(_DEFAULT_MAX_BYTES))
        )
        num_blocks = min(key_count // _KEYS_PER_BLOCK + 1, max_bytes // _BLOCK_BYTES)
        if key_count >= num_blocks * _MOST_KEYS_PER_BLOCK:
            _log.info(
                "%d keys outgrow %s, so their partners are shuffled",
                key_count,
                MAX_BYTES_CONF,
            )
            return NO_FILTER
        word_aggs = [
            F.expr(f"bit_or(shiftleft(1L, {_bit_mask_sql(word)})) AS {word}")
            for word in _WORD_COLUMNS
        ]
        return cls(
            num_blocks,
            _add_probe_columns(df, keys, num_blocks).groupBy("_block").agg(*word_aggs),
        )

    def stored(self) -> Self:
        """Return the filter with its blocks checkpointed for reuse."""
        return (
            self
            if self.blocks is None
            else replace(self, blocks=checkpoint(self.blocks))
        )

    def mark(self, df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
        """Add a boolean column indicating whether each row's key may be in the filter.

        Key types must match those the filter was built on. There are no false negatives.
        """
        if self.blocks is None:
            return df.withColumn(output_col, F.lit(True))
        all_bits_set = " & ".join(
            f"bit_get({word}, {_bit_mask_sql(word)})" for word in _WORD_COLUMNS
        )
        with_probes = _add_probe_columns(df, keys, self.size)
        joined = with_probes.join(F.broadcast(self.blocks), "_block", "left")
        marked = joined.withColumn(output_col, F.expr(all_bits_set).eqNullSafe(1))
        return marked.drop("_block", "_probes", *_WORD_COLUMNS)


NO_FILTER = BloomFilter(0, None)


def _add_probe_columns(
    df: DataFrame, keys: Sequence[str], num_blocks: int
) -> DataFrame:
    key_hash = F.xxhash64(*keys)
    return df.withColumns(
        {"_block": F.pmod(key_hash, F.lit(num_blocks)), "_probes": F.xxhash64(key_hash)}
    )


def _bit_mask_sql(word: str) -> str:
    """Return SQL for a key's bit index within a word, taken from six bits of ``_probes``."""
    return f"int(shiftright(_probes, {6 * _WORD_COLUMNS.index(word)}) & 63)"
