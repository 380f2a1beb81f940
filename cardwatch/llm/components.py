"""Connected components of a link table, found by distributed rounds of star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.session import scratch_path


def stored(frame: DataFrame) -> DataFrame:
    """Write a table to the shared scratch folder and read it back, which cuts its lineage."""
    path = scratch_path(frame.sparkSession, "llm")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked id with the smallest id that it can reach.

    ``links`` has long columns ``a`` and ``b``; direction, repeats and links of an id
    with itself don't matter, links with a null end are ignored. Returns ``id`` and
    ``component`` for every id that has a link with another.

    Each round links all larger neighbours of an id with its smallest one, then all
    smaller neighbours, until nothing changes; each component is then a star round its
    smallest id. An id with very many neighbours is reduced by a partial minimum, and its
    join is one that adaptive execution splits.
    """
    current = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                  F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return current.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct())
        before = now
        both = current.union(current.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        current = stored(small.select("e.*").where("a <> b").distinct())
