"""Cheap filters that bound what travels: hashed keys as a bitmap, and samples by hash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_key(rows: DataFrame, wanted: DataFrame, key: str = "id", most_bits: int = 27) -> DataFrame:
    """The rows whose ``key`` is among the distinct ones in ``wanted``.

    A bitmap of hashed keys drops most other rows where they lie, so that wide rows are only
    shuffled for a reason. It has about 16 places per key, but no more than ``2 ** most_bits``
    (16 MB), so it can be broadcast at any size; an exact join follows.
    """
    places = min(1 << most_bits, max(1 << 15, 16 * wanted.count()))
    place = F.pmod(F.xxhash64(key), F.lit(places)) + 1
    bitmap = wanted.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bitmap"))
    at = F.bitmap_bit_position(place)
    near = rows.select(F.struct(*rows.columns).alias("row"), F.bitmap_bucket_number(place).alias("bucket"),
                       at.cast("int").alias("at")).join(F.broadcast(bitmap), "bucket")
    byte = F.conv(F.hex(F.expr("substring(bitmap, at div 8 + 1, 1)")), 16, 10).cast("int")
    near = near.filter(F.getbit(byte, F.col("at") % 8) == 1).select("row.*")
    return near.join(wanted, key, "left_semi")


def smallest_hashes(rows: DataFrame, most: int, *columns: str) -> DataFrame:
    """The ``most`` rows with the smallest hash of ``columns``: the same sample in every run.

    Only rows below the hash that about so many rows are expected to reach are sorted, so what
    reaches the driver doesn't grow with the table or its partitions.
    """
    key = F.xxhash64(*columns)
    total = rows.count()
    if total > 2 * most:
        rows = rows.filter(key < int(-2 ** 63 + 2 ** 64 * (1.1 * most + 100) / total))
    return rows.orderBy(key, *columns).limit(most)
