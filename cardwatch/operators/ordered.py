"""Global order without a single partition.

A window with no ``partitionBy`` makes Spark move every row into one task.
Ranks, running sums and previous-row values over a whole table are instead
computed in two levels:

1. Every row gets an order-preserving *bucket*: if a row comes before another
   in the requested order, its bucket is not larger.  Buckets come from the
   data (day of a timestamp, top bits of a hash, or approximate quantile cut
   points) or are the stored numbers of sorted ranges, so two evaluations of a
   plan agree.
2. A window partitioned by the bucket does the local work; a small table of
   one row per bucket gives each bucket its offset (the totals of all earlier
   buckets) or its predecessor's last value; that table is bounded by the
   number of buckets, and is joined back on the bucket.

The first window already hash-partitions the rows by bucket, so the join back
reuses that partitioning and adds an exchange only for the small bucket table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.operators.joins import write_and_read
from cardwatch.session import scratch_path

DEFAULT_BUCKETS = 256
BUCKET = "_bucket"


def numeric_order_key(c: Column) -> Column:
    """A double that never decreases as the number increases."""
    return c.cast("double")


def hash_order_key(*parts: Column, purpose: str, seed: int) -> Column:
    """A seeded 60-bit integer hash of the given values, for reproducible shuffling.

    The value is the first 15 hexadecimal digits of an MD5 digest of
    '<purpose>:<seed>:<values>', so it depends only on the seed and the row's
    values, never on partitioning.
    """
    text = F.concat_ws(":", F.lit(purpose), F.lit(str(seed)), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def hash_bucket(hash_key: Column, buckets_log2: int = 10) -> Column:
    """Bucket of a 60-bit hash key: its top bits, uniform by construction."""
    return F.shiftright(hash_key, 60 - buckets_log2)


def in_ranges(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Write ``df`` in ranges of the given order and add each row's range number as ``_bucket``.

    Spark samples the order columns to cut the ranges, so they hold about as many rows each,
    whatever the columns' type; more rows make more ranges. Rows that agree in all of
    ``order_by`` share a range: end with a column that tells them apart where they may be many.
    As the numbers are stored, later reads agree on them. ``df`` is evaluated twice (to sample
    and to write); store it first where that is costly.
    """
    ranged = df.repartitionByRange(*order_by).withColumn(BUCKET, F.spark_partition_id())
    return write_and_read(ranged, scratch_path(df.sparkSession, "ranges"))


def with_quantile_buckets(df: DataFrame, key: Column, partition_by: Sequence[str] = (),
                          buckets: int = DEFAULT_BUCKETS, descending: bool = False,
                          accuracy: int = 10_000) -> DataFrame:
    """Add ``_bucket`` from approximate quantile cut points of ``key``.

    Cut points are computed per partition key with ``percentile_approx`` (a
    mergeable sketch, combined map-side); the result has one row per
    partition key holding ``buckets - 1`` numbers, so joining it back is a
    broadcast of a table bounded by the number of keys times ``buckets``.
    ``descending`` reverses the bucket order for descending sorts.
    """
    probs = [i / buckets for i in range(1, buckets)]
    keyed = df.withColumn("_order_key", key)
    cuts = keyed.groupBy(*partition_by).agg(
        F.percentile_approx("_order_key", probs, accuracy).alias("_cuts"))
    if partition_by:
        joined = keyed.join(F.broadcast(cuts), list(partition_by), "left")
    else:
        joined = keyed.withColumn("_cuts", cuts.scalar())
    position = F.size(F.filter(F.col("_cuts"), lambda c: c < F.col("_order_key")))
    bucket = (F.lit(buckets) - position) if descending else position
    return joined.withColumn(BUCKET, F.coalesce(bucket, F.lit(0))).drop("_cuts", "_order_key")


def running_totals(df: DataFrame, order_by: Sequence[Column], weights: Sequence[str],
                   partition_by: Sequence[str] = (), bucket: str = BUCKET,
                   prefix: str = "before_", parts: int | None = None) -> DataFrame:
    """For each row, the sum of each weight over rows strictly before it.

    Rows are ordered by ``order_by`` within ``partition_by``; ``bucket`` names
    an order-preserving bucket column already on ``df``.  Adds one column
    ``<prefix><weight>`` per weight.  With a weight of 1 per row this is the
    0-based row number; over distinct values it is the dense rank. With ``parts``,
    the buckets are dealt out into that many parts to be ordered.
    """
    keys = [*partition_by, bucket]
    local = Window.partitionBy(*keys).orderBy(*order_by) \
        .rowsBetween(Window.unboundedPreceding, -1)
    dealt = df.repartition(parts, *keys) if parts else df
    with_local = dealt.select("*", *[F.coalesce(F.sum(w).over(local), F.lit(0)).alias(f"_local_{w}")
                                     for w in weights])
    per_bucket = df.groupBy(*keys).agg(*[F.sum(w).alias(f"_bucket_{w}") for w in weights])
    earlier = Window.partitionBy(*partition_by).orderBy(bucket) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*keys, *[F.coalesce(F.sum(f"_bucket_{w}").over(earlier), F.lit(0))
                                         .alias(f"_offset_{w}") for w in weights])
    joined = with_local.join(offsets, keys, "inner")
    return joined.select(*df.columns, *[(F.col(f"_offset_{w}") + F.col(f"_local_{w}")).alias(prefix + w)
                                        for w in weights])


def previous_value(df: DataFrame, value: str, order_by: Sequence[Column],
                   partition_by: Sequence[str] = (), bucket: str = BUCKET,
                   out: str = "previous") -> DataFrame:
    """For each row, ``value`` of the row just before it (NULL for the first).

    The last value of each bucket is found with ``max_by`` over the ordering
    and handed to the next non-empty bucket of the same partition.
    """
    keys = [*partition_by, bucket]
    local = Window.partitionBy(*keys).orderBy(*order_by)
    with_local = df.withColumn("_prev_local", F.lag(value).over(local)) \
        .withColumn("_first_local", F.row_number().over(local) == 1)
    order_struct = F.struct(*order_by)
    last = df.groupBy(*keys).agg(F.max_by(F.col(value), order_struct).alias("_last"))
    earlier = Window.partitionBy(*partition_by).orderBy(bucket)
    handed = last.select(*keys, F.lag("_last").over(earlier).alias("_prev_bucket"))
    joined = with_local.join(handed, keys, "inner")
    return joined.select(*df.columns, F.when(F.col("_first_local"), F.col("_prev_bucket"))
                         .otherwise(F.col("_prev_local")).alias(out))
