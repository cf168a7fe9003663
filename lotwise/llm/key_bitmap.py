"""A bitmap of keys, which spares most rows without a match the way through a join.

A join moves whole rows, with their texts, even if few of them find a match.  The bitmap has
a bit for each hashed key of the smaller side and goes to all executors.  A row whose bit is
not set has no match and stays where it is; only the others need the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits in one row of the bitmap, as Spark's bitmap functions fix them.
ROW_BITS = 1 << 15
BITS_PER_KEY = 32
#: The bitmap takes 16 MB at most.  With very many keys more rows share their bits, and join.
MOST_ROWS = 4096


def split_by_key(rows: DataFrame, keys: DataFrame, n_keys: int, key_col: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those that may have a match in ``keys``, and those that have none.

    ``key_col`` is a 64-bit hash in both tables and never null; ``n_keys`` is about how many ``keys`` has.
    """
    size = min(MOST_ROWS, n_keys * BITS_PER_KEY // ROW_BITS + 1) * ROW_BITS
    place = F.pmod(F.col(key_col), F.lit(size))
    bitmap = (keys.groupBy(F.floor(place / ROW_BITS).alias("_row"))
              .agg(F.bitmap_construct_agg(place % ROW_BITS).alias("_bits")))
    bit = (place % ROW_BITS).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = (rows.withColumn("_row", F.floor(place / ROW_BITS)).join(F.broadcast(bitmap), "_row", "left")
              .withColumn("_set", F.coalesce(F.getbit(byte, bit % 8), F.lit(0)) == 1))
    return tuple(marked.where(part).select(*rows.columns) for part in (F.col("_set"), ~F.col("_set")))
