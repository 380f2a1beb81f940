"""Near-duplicate documents by compressed MinHash registers with leading-zero counts.

Each document is the set of its five-word shingles. A register keeps, for one bucket of
the hash space, the leading-zero count and a few following bits of the smallest hash.
Groups of registers are looked up together; pairs that meet are first compared by their
registers, then confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, LongType

from cardwatch.llm.components import connected_components, stored
from cardwatch.llm.words import WordHasher, mix, shingles
from cardwatch.operators.joins import broadcast_if_small

#: Registers that must agree for two documents to meet, and the number of such bands.
#: Two documents of similarity 0.75 miss each other in all bands once in four million cases.
ROWS, BANDS = 4, 40
REGISTERS = ROWS * BANDS
#: Bits that a register keeps after the first set bit, and the share of chance agreements.
MANTISSA_BITS = 10
CHANCE = 2.0 ** -MANTISSA_BITS / 3
#: Pairs whose estimate lies so far below the wanted similarity (five standard errors) are not confirmed.
SLACK = 5 * (0.75 * 0.25 / REGISTERS) ** 0.5
#: Shingles of a group's members that are compared with each other at once.
BLOCK = 2_000_000

_VALUE_BITS, _ROUND_BITS = 42, 14


def registers(shingle_set: np.ndarray) -> np.ndarray:
    """The registers of a non-empty shingle set, as 16-bit numbers.

    A bucket that no shingle falls into is filled by hashing the shingles again, for as
    many rounds as it takes, so that each register agrees with the probability of the
    sets' similarity for small sets too.
    """
    kept = np.full(REGISTERS, -1, np.int64)
    rounds, first = -(-8 * REGISTERS // len(shingle_set)), 0
    while True:
        turns = np.arange(first, first + rounds, dtype=np.uint64)
        x = mix(shingle_set[None, :] + (turns * np.uint64(0x9E3779B97F4A7C15))[:, None])
        bucket = (x >> np.uint64(32)) * np.uint64(REGISTERS) >> np.uint64(32)
        turn = np.minimum(turns, np.uint64((1 << _ROUND_BITS) - 1))[:, None]
        value = mix(x) >> np.uint64(64 - _VALUE_BITS)
        keys = np.sort(((bucket << np.uint64(_ROUND_BITS) | turn) << np.uint64(_VALUE_BITS) | value).ravel())
        at = np.searchsorted(keys, np.arange(REGISTERS, dtype=np.uint64) << np.uint64(_ROUND_BITS + _VALUE_BITS))
        found = keys[np.minimum(at, len(keys) - 1)]
        new = (kept < 0) & (found >> np.uint64(_ROUND_BITS + _VALUE_BITS) == np.arange(REGISTERS, dtype=np.uint64))
        kept[new] = (found[new] & np.uint64((1 << _VALUE_BITS) - 1)).astype(np.int64)
        if (kept >= 0).all():
            break
        first += rounds
    length = np.frexp(kept.astype(np.float64))[1]
    mantissa = (kept << (_VALUE_BITS - length)) >> (_VALUE_BITS - 1 - MANTISSA_BITS) & ((1 << MANTISSA_BITS) - 1)
    return ((_VALUE_BITS - length) << MANTISSA_BITS | mantissa).astype(np.uint16)


def sketch(docs: DataFrame) -> DataFrame:
    """Shingle count, set fingerprint and register bands for each row of (doc_id, text)."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            counts, prints, bands = [], [], []
            for _, words, offsets in hasher.blocks(batch.column(1)):
                for start, end in zip(offsets[:-1], offsets[1:]):
                    found = shingles(words[start:end])
                    counts.append(len(found))
                    prints.append(b"" if not len(found) else np.array(
                        [found.sum(dtype=np.uint64), mix(found).sum(dtype=np.uint64)]).tobytes())
                    bands.append(registers(found).view(np.int64) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(prints, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_print", "bands"])

    return docs.mapInArrow(work, "doc_id long, n_shingles long, set_print binary, bands array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """The sorted shingle hashes of each row of (doc_id, text), as binary."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for row, words, offsets in hasher.blocks(batch.column(1)):
                sets = [shingles(words[a:b]).tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sets)), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    return docs.mapInArrow(work, "doc_id long, shingles binary")


def named_by(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ids are among ``ids`` (doc_id, from stored rows).

    While the ids are few they are broadcast, so that whole texts are not shuffled to find some of them.
    """
    return docs.join(broadcast_if_small(ids.distinct()), "doc_id", "left_semi")


def estimate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Similarity from rows of registers, corrected for registers that agree by chance."""
    return ((left == right).mean(axis=-1) - CHANCE) / (1 - CHANCE)


@pandas_udf(DoubleType())
def estimated_similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    """Estimated Jaccard similarity of two band arrays."""
    return pd.Series([float(estimate(np.asarray(a, np.int64).view(np.uint16), np.asarray(b, np.int64).view(np.uint16)))
                      for a, b in zip(left, right)], dtype=float)


@pandas_udf(LongType())
def common_shingles(left: pd.Series, right: pd.Series) -> pd.Series:
    """Number of hashes that two sorted shingle sets share."""
    def count(a: bytes, b: bytes) -> int:
        both = np.sort(np.concatenate((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64))), kind="stable")
        return int((both[1:] == both[:-1]).sum())
    return pd.Series([count(a, b) for a, b in zip(left, right)], dtype="int64")


def _confirmed(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    side = lambda name: sketches.select(F.col("rep").alias(name), F.col("bands").alias(f"bands_{name}"))
    likely = stored(pairs.join(side("a"), "a").join(side("b"), "b")
                    .where(estimated_similarity("bands_a", "bands_b") >= percent / 100 - SLACK).select("a", "b"))
    wanted = named_by(docs, likely.select(F.explode(F.array("a", "b")).alias("doc_id")))
    sets = stored(shingle_sets(wanted).dropDuplicates(["doc_id"]))
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"set_{name}"))
    size = lambda name: F.octet_length(f"set_{name}") / 8
    return (likely.join(side("b"), "b").join(side("a"), "a")
            .withColumn("common", common_shingles("set_a", "set_b"))
            .where(100 * F.col("common") >= percent * (size("a") + size("b") - F.col("common"))).select("a", "b"))


class Overlaps:
    """How many shingles one of several sets shares with each of them."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self._ends = np.cumsum([0, *map(len, sets)])
        _, self._codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        self._first = np.concatenate(([0], np.cumsum(counts)))
        self._owners = np.repeat(np.arange(len(sets)), np.diff(self._ends))[np.argsort(self._codes, kind="stable")]

    def of(self, i: int) -> np.ndarray:
        codes = self._codes[self._ends[i]:self._ends[i + 1]]
        sizes = self._first[codes + 1] - self._first[codes]
        place = np.repeat(self._first[codes] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.bincount(self._owners[place], minlength=len(self._ends) - 1)


def joining_links(rep: np.ndarray, component: np.ndarray, left: np.ndarray, right: np.ndarray, signs: np.ndarray,
                  sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between ``left`` and ``right`` members that join different components, no more than it takes.

    Members whose registers look alike are confirmed on their full sets. Once two components are
    linked they count as one.
    """
    overlaps, component, found = Overlaps(sets), component.copy(), []
    sizes = np.array([len(s) for s in sets])
    for i in left:
        fit = right[component[right] != component[i]]
        fit = fit[estimate(signs[i], signs[fit]) >= percent / 100 - SLACK]
        if not len(fit):
            continue
        common = overlaps.of(i)[fit]
        for j in fit[100 * common >= percent * (sizes[i] + sizes[fit] - common)]:
            if component[i] != component[j]:
                component[component == component[j]] = component[i]
                found.append((max(rep[i], rep[j]), min(rep[i], rep[j])))
    return found


def _across_components(members: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (a, b) that join the components of each group (pivot, rep, component, bands, n_shingles).

    Large groups are cut into blocks by the size of their sets, and each pair of blocks meets in a
    task of its own.
    """
    parts = members.groupBy("pivot").agg(F.ceil(F.sum("n_shingles") / BLOCK).alias("parts"))
    meetings = members.join(parts, "pivot").withColumn("block", F.pmod(F.xxhash64("rep"), "parts")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    wanted = named_by(docs, members.select(F.col("rep").alias("doc_id")))
    sets = stored(shingle_sets(wanted).dropDuplicates(["doc_id"])).withColumnRenamed("doc_id", "rep")
    meetings = meetings.join(sets, "rep").select(
        "pivot", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "rep",
        "component", "bands", "shingles")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        signs = np.stack([np.asarray(x, np.int64) for x in group.bands]).view(np.uint16)
        rep, component, at = (group[c].to_numpy() for c in ("rep", "component", "block"))
        found = joining_links(rep, component, np.flatnonzero(at == group.low.iloc[0]), np.flatnonzero(at == group.high.iloc[0]),
                              signs, [np.frombuffer(x, np.uint64) for x in group.shingles], percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return meetings.groupBy("pivot", "low", "high").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 75, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents that are linked by near-identical shingle sets.

    Two documents are linked when 100 * common >= percent * union of their distinct
    five-word shingles (words split at white space, A-Z folded). Returns a row per input
    row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable over links)
    and ``kept`` (whether that is the row's own id).

    Documents without words link with nothing; a null text is an empty one, and a row
    with a null id gets a null component and is kept. Copies of one shingle set are joined
    before any search, so a large group of copies costs one search. Other columns are ignored.

    Each bucket of equal bands is searched from one pivot, which joins groups of near
    copies without comparing all their pairs. Where the buckets of a pivot then still hold
    several components, these are compared with each other, so no link that the bands show is
    lost; only as many links are passed on as it takes to join the components.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    sketches = stored(sketch(docs))
    reps = stored(sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_print")
                  .agg(F.min("doc_id").alias("rep"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n_shingles")))
    buckets = reps.select("rep", F.posexplode("bands")).select("rep", F.xxhash64("pos", "col").alias("bucket"))
    pivots = buckets.groupBy("bucket").agg(F.count("*").alias("members"),
                                           F.min_by("rep", F.xxhash64("rep")).alias("pivot")).where("members > 1")
    members = stored(buckets.join(pivots, "bucket").select("pivot", "rep").distinct())
    pairs = members.where("rep <> pivot").select(F.greatest("rep", "pivot").alias("a"),
                                                 F.least("rep", "pivot").alias("b")).distinct()
    links = stored(_confirmed(pairs, reps, docs, percent))
    labels = connected_components(links)

    placed = members.join(labels, F.col("rep") == F.col("id"), "left").select(
        "pivot", "rep", F.coalesce("component", "rep").alias("component"))
    mixed = placed.groupBy("pivot").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    rest = stored(placed.join(mixed.select("pivot"), "pivot").join(reps.select("rep", "bands", "n_shingles"), "rep"))
    labels = stored(connected_components(links.union(_across_components(rest, docs, percent))))

    groups = reps.join(labels, F.col("rep") == F.col("id"), "left").select(
        "set_print", F.coalesce("component", "rep").alias("component_id"))
    return (sketches.join(groups, "set_print", "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))
