"""Nearest neighbours of every row, over a tree of cells.

1. Rows are dealt into cells of at most ``per_bucket`` rows. A larger cell is cut at quantiles of
   its most spread feature, again and again, so cells stay small however many rows there are.
2. Each row is compared with its own cell, which gives k candidates and the distance to the k-th.
3. A nearer row can lie only in a cell whose bounding box is within that distance. These are found
   from the root of the tree down, by joins on the parent cell; the row is copied to each of them
   and compared there.

No candidate list is capped, and no step compares rows of cells that are too far apart.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.joins import write_and_read
from cardwatch.session import scratch_path

# The comparisons run in Python workers, which need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Quantiles at which a large cell is cut, and rows that are compared with a cell at once.
FAN, BLOCK = 16, 256
FOUND = "id long, neighbours array<struct<dist2: double, nid: long, nfeatures: array<double>>>"


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + v)


def _box_distance(x: Column, low: Column, high: Column) -> Column:
    """Squared distance of a point from a box; 0 inside."""
    below = F.zip_with(low, x, lambda a, b: F.greatest(a - b, F.lit(0.0)))
    above = F.zip_with(x, high, lambda a, b: F.greatest(a - b, F.lit(0.0)))
    return _sum(F.zip_with(below, above, lambda a, b: (a + b) * (a + b)))


def _cells(points: DataFrame, per_bucket: int) -> tuple[DataFrame, list[DataFrame]]:
    """Rows with their ``cell`` and ``bound`` (a squared distance within which k others lie), and the
    tree: for each level the cells with their parent, box and whether they are ``cut`` further."""
    spark = points.sparkSession
    dims = range(len((points.select("features").first() or [[]])[0]))
    each = lambda f: F.array(*[f(F.col("features")[i]) for i in dims])
    rows = write_and_read(points.select("id", "features", F.lit("").alias("cell"), F.lit(float("inf")).alias("bound")),
                          scratch_path(spark, "neighbours"))
    new, levels = rows, []
    while True:
        boxes = new.groupBy("cell").agg(F.count("*").alias("n"), each(F.min).alias("low"), each(F.max).alias("high"),
                                        each(F.stddev_pop).alias("spread"))
        boxes = write_and_read(boxes.select(
            "*", F.regexp_replace("cell", "/[^/]*$", "").alias("parent"),
            ((F.col("n") > per_bucket) & (F.array_max("spread") > 0)).alias("cut")), scratch_path(spark, "neighbours"))
        levels.append(boxes)
        large = boxes.where("cut").select("cell", F.array_position("spread", F.array_max("spread")).cast("int").alias("axis"),
                                          _sum(F.zip_with("low", "high", lambda a, b: (b - a) * (b - a))).alias("size"))
        if large.isEmpty():
            return rows, levels
        placed = rows.join(large, "cell", "left").withColumn("x", F.element_at("features", F.col("axis")))
        cuts = placed.where("axis IS NOT NULL").groupBy("cell").agg(
            F.percentile_approx("x", [i / FAN for i in range(1, FAN)], 1000).alias("cuts"))
        # Values equal to a cut get a part of their own, so each cut makes cells smaller even among many ties.
        part = F.size(F.filter("cuts", lambda c: c < F.col("x"))) + F.size(F.filter("cuts", lambda c: c <= F.col("x")))
        rows = write_and_read(placed.join(cuts, "cell", "left").select(
            "id", "features", F.when(F.col("axis").isNull(), F.col("cell")).otherwise(F.concat_ws("/", "cell", part.cast("string"))).alias("cell"),
            F.coalesce("size", "bound").alias("bound"), F.col("axis").isNotNull().alias("new")), scratch_path(spark, "neighbours"))
        new, rows = rows.where("new"), rows.drop("new")


def _nearest(probes: pd.DataFrame, cell: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    """The k rows of a cell that are nearest to each probe, itself left out; ties by id."""
    ids, points = cell["id"].to_numpy(), np.stack(cell["features"].to_numpy())
    order = np.argsort(ids)
    ids, points = ids[order], points[order]
    for first in range(0, len(probes), BLOCK):
        part = probes.iloc[first:first + BLOCK]
        x = np.stack(part["features"].to_numpy())
        distance = np.zeros((len(x), len(points)))
        for i in range(x.shape[1]):
            distance += (x[:, i, None] - points[None, :, i]) ** 2
        distance[part["id"].to_numpy()[:, None] == ids] = np.inf
        best = np.argsort(distance, axis=1, kind="stable")[:, :k]
        yield pd.DataFrame({"id": part["id"].to_numpy(), "neighbours": [
            [{"dist2": distance[row, j], "nid": ids[j], "nfeatures": points[j]} for j in found if distance[row, j] < np.inf]
            for row, found in enumerate(best)]})


def nearest_neighbours(points: DataFrame, k: int = 5, per_bucket: int = 2000, exact: bool = True) -> DataFrame:
    """The k nearest other rows of every row of ``points`` (distinct ``id``, ``features``).

    Returns ``id``, ``neighbours``: an array of k structs (``dist2``, ``nid``, ``nfeatures``)
    ordered by squared distance, then neighbour id. Without ``exact``, cells beyond two thirds of
    the distance to the k-th candidate are left out: each neighbour found is then at most 1.5
    times as far away as the true one. Rows that agree in all features share a cell.
    """
    rows, levels = _cells(points, max(per_bucket, k + 1))

    def own_cell(cell: pd.DataFrame) -> pd.DataFrame:
        return pd.concat(_nearest(cell, cell, k))

    def other_cell(probes: pd.DataFrame, cell: pd.DataFrame) -> pd.DataFrame:
        return pd.concat(_nearest(probes, cell, k)) if len(probes) else pd.DataFrame({"id": [], "neighbours": []}, dtype=object)

    first = rows.groupBy("cell").applyInPandas(own_cell, FOUND)
    if len(levels) == 1:
        return first
    first = write_and_read(first, scratch_path(points.sparkSession, "neighbours"))
    kth = F.when(F.size("neighbours") >= k, F.element_at("neighbours", k)["dist2"])
    reach = F.least(kth, F.col("bound")) * (1.0 if exact else 1 / 1.5 ** 2)
    probes = rows.join(first, "id").select("id", "features", F.col("cell").alias("home"), reach.alias("reach"), F.lit("").alias("parent"))
    hits = None
    for boxes in levels[1:]:
        near = probes.join(boxes.select("parent", "cell", "low", "high", "cut"), "parent").where(
            _box_distance(F.col("features"), F.col("low"), F.col("high")) <= F.col("reach"))
        found = near.where("NOT cut AND cell <> home").select("id", "features", "cell")
        hits = found if hits is None else hits.unionAll(found)
        probes = near.where("cut").select("id", "features", "home", "reach", F.col("cell").alias("parent"))
    hits = write_and_read(hits, scratch_path(points.sparkSession, "neighbours"))
    second = hits.groupBy("cell").cogroup(rows.groupBy("cell")).applyInPandas(other_cell, FOUND)
    return first.unionAll(second).groupBy("id").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list("neighbours"))), 1, k).alias("neighbours"))
