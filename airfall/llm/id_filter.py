"""A compact filter of ids, so that rows of a large table without a partner need not move."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter for each id; two of them are set, so about one other id in 70 passes.
_BITS_PER_ID = 16
#: Where the bits of a hash begin that choose the second one.
_SECOND = 20


def hash_filter(hashes: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A function for tasks: which of an array of hashes may be among ``hashes`` (one bigint column); true for every one that is.

    Bits 0 to 47 of the hashes must be evenly spread.  The filter is a Bloom
    filter of 2 to 4 bytes a hash, which each task gets.
    """
    size = 1 << max(6, (hashes.count() * _BITS_PER_ID - 1).bit_length())
    hashed = hashes.select(F.col(hashes.columns[0]).alias("h"))
    places = hashed.select(F.explode(F.array(F.col("h"), F.shiftrightunsigned("h", _SECOND))).alias("p")).select(F.col("p").bitwiseAND(size - 1).alias("p"))
    words = places.groupBy(F.shiftright("p", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(p & 63 AS int)))").alias("bits")).toArrow()
    table = np.zeros(size >> 6, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    shared = hashes.sparkSession.sparkContext.broadcast(table)

    def known(values: np.ndarray) -> np.ndarray:
        h, bits = values.view(np.uint64), shared.value.view(np.uint64)
        first, second = h & np.uint64(size - 1), (h >> np.uint64(_SECOND)) & np.uint64(size - 1)
        set_in = [bits[p >> np.uint64(6)] >> (p & np.uint64(63)) & np.uint64(1) for p in (first, second)]
        return (set_in[0] & set_in[1]).astype(bool)

    return known


def may_be_among(ids: DataFrame, id_column: Column) -> Column:
    """Whether ``id_column`` may be one of ``ids`` (one bigint column); true for every one that is.

    About one other id in 70 passes.
    """
    among = hash_filter(ids.select(F.xxhash64(F.col(ids.columns[0]).cast("long"))))

    @F.pandas_udf("boolean")
    def known(hashes: pd.Series) -> pd.Series:
        return pd.Series(among(hashes.to_numpy()))

    return known(F.xxhash64(id_column.cast("long")))
