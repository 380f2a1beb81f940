"""Distribution statistics: exact and approximate percentiles, histogram, density.

The exact percentile does not gather values into one task.  Rows are first
reduced to one row per distinct value with its multiplicity (combined
map-side), which is written once; the distinct values get cumulative counts through bucketed
running totals, and the two order statistics around the requested rank are
picked by a global aggregate whose partial results are one row per task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.joins import write_and_read
from cardwatch.operators.ordered import numeric_order_key, running_totals, with_quantile_buckets
from cardwatch.session import scratch_path


def exact_percentile(df: DataFrame, column: str, q: float) -> DataFrame:
    """One row: the ``q`` percentile of ``column`` with linear interpolation, and n.

    With values sorted ascending v_0..v_(n-1), p = q*(n-1), i = floor(p), the
    result is v_i + (p - i)*(v_(i+1) - v_i), or v_i when i = n-1.  NULL values
    are ignored.  Columns: ``value``, ``n``.
    """
    counts = (df.where(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_c")))
    # Stored, as the steps below read it several times and would look for the bucket of every row, not value.
    counts = write_and_read(counts, scratch_path(df.sparkSession, "values"))
    bucketed = with_quantile_buckets(counts, numeric_order_key(F.col("_v")))
    ranked = running_totals(bucketed, [F.col("_v")], ["_c"])
    n = F.sum("_c")
    p = F.lit(q) * (n - 1)
    i = F.floor(p)
    stats = ranked.agg(F.struct(n.alias("n"), p.alias("p"), i.alias("i"))).scalar()
    with_stats = ranked.select("*", *[stats.getField(name).alias(name) for name in ("n", "i", "p")])
    lower = F.max(F.when(F.col("before__c") <= F.col("i"), F.col("_v")))
    upper = F.max(F.when(F.col("before__c") <= F.col("i") + 1, F.col("_v")))
    picked = with_stats.agg(lower.alias("lo"), upper.alias("hi"),
                            F.first("p").alias("p"), F.first("i").alias("i"), F.first("n").alias("n"))
    value = F.when(F.col("i") >= F.col("n") - 1, F.col("lo")) \
        .otherwise(F.col("lo") + (F.col("p") - F.col("i")) * (F.col("hi") - F.col("lo")))
    return picked.select(value.alias("value"), F.col("n").cast("long").alias("n"))


def approx_percentile(df: DataFrame, column: str, q: float, accuracy: int = 10_000) -> DataFrame:
    """One row: an approximate ``q`` percentile (rank error at most n/accuracy) and exact n.

    ``percentile_approx`` keeps a mergeable Greenwald-Khanna sketch per task;
    only the sketches cross the network.
    """
    return df.agg(F.percentile_approx(column, q, accuracy).alias("value"),
                  F.count(column).alias("n"))


def high_amount_flag(labeled: DataFrame, q: float = 0.95, column: str = "amount") -> DataFrame:
    """Add ``high_amount``: 1 where the amount is strictly above its ``q`` percentile.

    The threshold is a one-row result used as a scalar subquery, evaluated once
    and shipped to every task; NULL amounts get 0.  One-row statistics in
    this module are packed into a single struct subquery for the same reason.
    """
    threshold = exact_percentile(labeled, column, q).select("value").scalar()
    return labeled.withColumn("high_amount", F.when(F.col(column) > threshold, 1).otherwise(0))


def histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram from the minimum to the maximum, empty bins kept.

    Bin b covers [lo + b*w, lo + (b+1)*w) and the last bin also holds the
    maximum; when all values are equal the range is widened by 0.5 each way.
    Columns: ``bin``, ``lower``, ``upper``, ``transactions``.
    """
    values = df.where(F.col(column).isNotNull())
    lo_v, hi_v = F.min(column), F.max(column)
    bounds = values.agg(F.struct(
        F.when(lo_v == hi_v, lo_v - 0.5).otherwise(lo_v).alias("lo"),
        F.when(lo_v == hi_v, hi_v + 0.5).otherwise(hi_v).alias("hi"))).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    width = (hi - lo) / F.lit(float(bins))
    v = F.col(column)
    guess = F.least(F.greatest(F.floor((v - lo) / width), F.lit(0)), F.lit(bins - 1))
    lower_edge = lo + guess * width
    upper_edge = lo + (guess + 1) * width
    index = (F.when(v < lower_edge, guess - 1)
             .when((v >= upper_edge) & (guess < bins - 1), guess + 1)
             .otherwise(guess))
    counts = values.groupBy(F.greatest(F.least(index, F.lit(bins - 1)), F.lit(0)).cast("int").alias("bin")) \
        .agg(F.count(F.lit(1)).alias("transactions"))
    spark = df.sparkSession
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", (lo + F.col("bin") * width).alias("lower"),
                    (lo + (F.col("bin") + 1) * width).alias("upper"),
                    F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions")))


def gaussian_kde(df: DataFrame, column: str, points: int = 200, bins: int = 50,
                 cutoff: float = 40.0) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points from minimum to maximum.

    Bandwidth is Scott's rule, sample standard deviation times n^(-1/5).
    ``scaled`` is the density times n times the ``bins``-bin histogram width,
    so the curve overlays the histogram.  NULL density when n < 2 or all
    values are equal.

    Values are first reduced to distinct values with counts.  Each distinct
    value adds to the grid points within ``cutoff`` bandwidths of it; beyond
    that the Gaussian term underflows to exactly 0.0 in double precision, so
    skipping it changes nothing.  The grid indices in range are generated by
    ``sequence`` and summed per point with a partial aggregate, so no value is
    paired with the whole grid.
    Columns: ``point``, ``x``, ``density``, ``scaled``.
    """
    values = df.where(F.col(column).isNotNull())
    count = F.count(F.lit(1))
    stats = values.agg(F.struct(F.min(column).alias("lo"), F.max(column).alias("hi"), count.alias("n"),
                                (F.stddev_samp(column) * F.pow(count.cast("double"), F.lit(-0.2))).alias("h"))).scalar()
    lo, hi, n, h = (stats.getField(f) for f in ("lo", "hi", "n", "h"))
    step = (hi - lo) / F.lit(float(points - 1))
    counts = values.groupBy(F.col(column).alias("_a")).agg(F.count(F.lit(1)).alias("_c"))
    first = F.greatest(F.ceil((F.col("_a") - F.lit(cutoff) * h - lo) / step), F.lit(0))
    last = F.least(F.floor((F.col("_a") + F.lit(cutoff) * h - lo) / step), F.lit(points - 1))
    usable = (n >= 2) & (hi > lo) & (h > 0)
    reach = counts.where(usable).select(
        "_a", "_c", F.explode(F.sequence(first.cast("int"), last.cast("int"))).alias("point"))
    x = lo + F.col("point") * step
    z = (x - F.col("_a")) / h
    sums = reach.groupBy("point").agg(F.sum(F.col("_c") * F.exp(-0.5 * z * z)).alias("_s"))
    grid = df.sparkSession.range(points).select(F.col("id").cast("int").alias("point"))
    density = F.when(usable, F.coalesce(F.col("_s"), F.lit(0.0)) / (n * h * math.sqrt(2 * math.pi)))
    return (grid.join(sums, "point", "left")
            .select("point", x.alias("x"), density.alias("density"),
                    (density * n * (hi - lo) / F.lit(float(bins))).alias("scaled")))
