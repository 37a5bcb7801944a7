"""A bit field of keys, to leave rows out before they are shuffled for a join.

It may let other rows pass, so the join still decides. It never holds back a
row whose key is in the set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits per key, and the field's size: from one block up to 128 MB.
BITS_PER_KEY = 32
_BLOCK_BITS = 4096 * 8
MAX_BITS = 1 << 30


def may_hold(keys: DataFrame) -> Callable[[str | Column], Column]:
    """A column function that tells whether a 64-bit key may be in the one column of `keys`. Null never is."""
    key = F.col(keys.columns[0])
    size = min(MAX_BITS, max(_BLOCK_BITS, 1 << (keys.count() * BITS_PER_KEY).bit_length()))
    place = F.pmod(key, F.lit(size)) + 1
    blocks = keys.where(key.isNotNull()).groupBy(F.bitmap_bucket_number(place).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    field = np.zeros(size // 8, np.uint8)
    for row in blocks.toLocalIterator():
        start = (row.block - 1) * _BLOCK_BITS // 8
        field[start : start + _BLOCK_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(field)

    def test(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        field = shared.value
        for batch in batches:
            places = batch.fill_null(0).to_numpy(zero_copy_only=False) % size
            found = (field[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)
            yield pa.array(found & batch.is_valid().to_numpy(zero_copy_only=False))

    return F.arrow_udf(test, "boolean")
