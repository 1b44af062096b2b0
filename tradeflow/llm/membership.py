"""A fixed-size bit set of keys, to drop rows without a partner before they are shuffled for a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of 64 bits in the set. The table has no more rows than this, whatever the number of keys, so it
#: can always be broadcast.
WORDS = 1 << 15


def keep_possible(rows: DataFrame, row_key: Column, keys: DataFrame, key: Column) -> DataFrame:
    """The rows whose 64-bit hash ``row_key`` may be among the hashes ``key`` of ``keys``.

    No row with a partner is lost; the more keys, the more rows without one stay. The partition of
    ``rows`` is kept: nothing but the bit set moves.
    """
    def word_of(k: str) -> Column:
        return F.pmod(F.shiftrightunsigned(k, 6), F.lit(WORDS)).cast("int")

    bits = (keys.select(key.alias("_key")).filter("_key is not null").groupBy(word_of("_key").alias("_at"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(_key & 63 as int))")).alias("_bits")))
    return (rows.withColumn("_key", row_key).join(F.broadcast(bits), word_of("_key") == F.col("_at"))
            .filter(F.expr("getbit(_bits, cast(_key & 63 as int)) = 1")).drop("_key", "_at", "_bits"))
