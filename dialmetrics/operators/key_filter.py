"""Picking the rows of a log that may match a long list of keys, without moving the log.

A join with a long list sends every row of a wide log over the network, even
if few match. The hashes of the keys as a bitmap take the same few megabytes
however many there are, so every task can hold it and name the rows that
surely don't match. The others still need an exact comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Places of the bitmap; it takes an eighth of that in bytes.
PLACES = 1 << 26


def with_possible_match(rows: DataFrame, keys: DataFrame, columns: list[str], into: str) -> DataFrame:
    """``rows`` with a boolean column ``into``: false only if no row of ``keys`` has the same ``columns`` (NULL equal to NULL)."""
    place = F.pmod(F.xxhash64(*columns), F.lit(PLACES))
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    marks = keys.select(bucket.alias("_bucket"), bit.alias("_bit")).repartition("_bucket")
    bitmap = marks.groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    found = rows.withColumn("_bucket", bucket).withColumn("_bit", bit).join(F.broadcast(bitmap), "_bucket", "left")
    byte = F.conv(F.hex(F.substring("_bits", (F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1
    return found.withColumn(into, F.coalesce(is_set, F.lit(False))).drop("_bucket", "_bit", "_bits")
