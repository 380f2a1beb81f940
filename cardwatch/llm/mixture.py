"""Mixing sources to target weights: how many words of each document a training mix takes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.components import stored
from cardwatch.operators.ordered import in_ranges, running_totals

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target``, the words that the mix wants of each source (``source_size``, ``weight``).

    All targets together are ``share`` of all words, dealt out by weight. No target is above
    ``most`` times its source's words: what is above goes to the other sources, again by weight,
    until none is above. Each round is one sum over the sources, and fixes at least one of them.
    """
    full = F.col("source_size") * most
    per_weight, fixed = 0.0, -1
    while True:
        is_full = full <= F.col("weight") * per_weight
        row = sources.agg(F.count_if(is_full).alias("fixed"), F.sum("source_size").alias("words"),
                          F.sum(F.when(is_full, F.col("source_size"))).alias("full"),
                          F.sum(F.when(~is_full, F.col("weight"))).alias("weight")).first()
        if row["fixed"] == fixed or not row["weight"]:
            break
        fixed = row["fixed"]
        per_weight = max(0.0, share * row["words"] - most * (row["full"] or 0)) / row["weight"]
    open_target = F.col("weight") * (per_weight if row["weight"] else float("inf"))
    return sources.withColumn("target", F.least(full, open_target).cast("double"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                seed: int = 42) -> DataFrame:
    """Choose how many words of each document (doc_id, source, text) go into a training mix.

    Sources in code point order, a null source last, get the ``weights`` in turn, which repeat;
    :func:`source_targets` makes targets of them. Within its source each document has a random
    place, by a hash of its id. The mix takes whole passes over the source, then documents from
    the first place on until the target is met; the last one is cut there.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``start`` (words
    of the source before this document, in the random order) and ``taken`` (words that the mix
    takes, repeats counted). A null or empty text has no words and adds none. Repeated rows count
    each time. Other columns are ignored. An empty table gives an empty result.
    """
    # A key that sorts as the source does, but is never null: null comes last.
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(">"))
    sizes = stored(docs.select("doc_id", key.alias("key"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                               .cast("long").alias("size"), F.xxhash64(F.lit(seed), "doc_id").alias("place"))
                   .withColumn("row", F.monotonically_increasing_id()))

    sources = in_ranges(sizes.groupBy("key").agg(F.sum("size").alias("source_size")), ["key"]).withColumn("one", F.lit(1))
    numbered = running_totals(sources, [F.col("key")], ["one"])
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("before_one") % len(weights) + 1).cast("int"))
    targets = source_targets(stored(numbered.select("key", "source_size", weight.alias("weight"))), share, most)

    order = ["key", "place", "doc_id", "size", "row"]
    placed = running_totals(in_ranges(sizes, order), [F.col(c) for c in order[1:]], ["size"], partition_by=["key"])
    budget = F.floor("target")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - passes * F.col("source_size") - F.col("before_size")
    taken = passes * F.col("size") + F.least(F.greatest(rest, F.lit(0)), F.col("size"))
    return placed.join(targets, "key").select(
        "doc_id", F.when(F.col("key") != ">", F.substring("key", 2, 1 << 30)).alias("source"), "size", "source_size",
        "target", F.col("before_size").alias("start"), taken.cast("long").alias("taken"))
