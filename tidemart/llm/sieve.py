"""Pre-filter a join with a Bloom filter to avoid shuffling rows that cannot match.

The build side's join keys are inserted into a blocked Bloom filter (Putze et al., 2007) backed by
Spark bitmaps. Each key hashes to one block and sets a few bits in it. The filter grows with the key
count up to a size limit. Beyond that, false positives increase, but there are no false negatives.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    conv,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from tidemart.session import MEGABYTE

# At 16 bits per key, the false positive rate is about 1 in 400 and 128 MB holds 67 million keys.
FILTER_BYTES = 128 * MEGABYTE
_BITS_PER_KEY, _BITS_SET = 16, 4

# Size of the bitmaps produced by ``bitmap_construct_agg``.
_BLOCK_BITS = 2**15


def _is_bit_set(bitmap: Column, bit: Column) -> Column:
    byte = substring(bitmap, shiftright(bit, 3).cast("int") + 1, 1)
    return getbit(conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1


def sieve(
    probe_df: DataFrame,
    build_df: DataFrame,
    join_key: str,
    filter_bytes: int = FILTER_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Split ``probe_df`` into rows whose key may be in ``build_df`` and rows that cannot match.

    ``probe_df`` is not shuffled, and the broadcast is limited to ``filter_bytes`` or one block,
    whichever is larger. ``build_df`` is read twice and should be materialised. ``join_key`` must
    have the same type on both sides and may be null.
    """
    required_blocks = math.ceil(build_df.count() * _BITS_PER_KEY / _BLOCK_BITS)
    n_blocks = max(1, min(required_blocks, 8 * filter_bytes // _BLOCK_BITS))

    def block_index(df: DataFrame) -> Column:
        return pmod(xxhash64(df[join_key]), n_blocks)

    def bit_positions(df: DataFrame) -> list[Column]:
        return [
            pmod(xxhash64(df[join_key], lit(i)), _BLOCK_BITS) for i in range(_BITS_SET)
        ]

    # Repartition before aggregating: partial bitmaps would cost every task the full filter size.
    bloom = (
        build_df.select(
            block_index(build_df).alias("block"),
            explode(array(*bit_positions(build_df))).alias("bit"),
        )
        .repartition("block")
        .groupBy("block")
        .agg(bitmap_construct_agg("bit").alias("bitmap"))
        .hint("broadcast")
    )
    bit_checks = (_is_bit_set(bloom["bitmap"], bit) for bit in bit_positions(probe_df))
    may_match = reduce(and_, bit_checks, bloom["block"] == block_index(probe_df))
    return probe_df.join(bloom, may_match, "left_semi"), probe_df.join(
        bloom, may_match, "left_anti"
    )
