"""Document fingerprints that stay alike under edits.

A shared random walk reads a text: at each step the letter under the pointer decides by a
shared random bit whether the pointer moves on. Two texts that differ by a few edits soon
walk in step again, so their edit distance shows as a Hamming distance between what the
walks see (Chakraborty, Goldenberg and Koucky 2016). A fingerprint keeps what is seen at
sampled steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import IntegerType

from cardwatch.llm.words import mix

#: Sampled steps of a fingerprint, letters seen at each, and the period of the walk's random bits.
SLOTS, SEEN, PERIOD = 64, 4, 4096


class Walker:
    """The shared random walk; every instance makes the same fingerprints."""

    def __init__(self) -> None:
        rng = np.random.default_rng(2016)
        bits = rng.random((256, PERIOD)) < 0.5
        bits[:, -1] = True
        stay = np.ones((256, PERIOD), np.uint8)
        for step in range(PERIOD - 2, -1, -1):
            stay[:, step] = np.where(bits[:, step], 1, np.minimum(stay[:, step + 1] + 1, 255))
        self._stay = [row.tobytes() for row in stay]
        # Each slot samples the last of its record steps before the walk's end. That step is spread evenly
        # over the walk, and is mostly the same for walks of nearly the same length.
        steps, columns = np.zeros(SLOTS), []
        while (steps < 1e12).any():
            columns.append(steps)
            steps = np.ceil((steps + 1) / rng.random(SLOTS))
        self._records = np.stack([*columns, np.full(SLOTS, np.inf)], axis=1)

    def fingerprint(self, text: str) -> np.ndarray:
        """What the walk sees at each slot's step, as 16-bit numbers; all 0 for an empty text."""
        if not text:
            return np.zeros(SLOTS, np.uint16)
        letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        stay, at, last = self._stay, 0, PERIOD - 1
        left = np.array([at := at + stay[c][at & last] for c in (mix(letters) & np.uint64(255)).astype(np.uint8).tobytes()])
        sampled = self._records[np.arange(SLOTS), (self._records < at).sum(axis=1) - 1]
        spots = np.searchsorted(left, sampled, "right")
        padded = np.concatenate((letters, np.zeros(SEEN, np.uint64)))
        seen = np.zeros(SLOTS, np.uint64)
        for i in range(SEEN):
            seen = mix(seen + padded[spots + i] + np.uint64(1))
        return (seen >> np.uint64(48)).astype(np.uint16)


def likeness(left: np.ndarray, right: np.ndarray) -> float:
    """Share of slots that agree."""
    return float((left == right).mean())


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) for each row of (doc_id, text); a null text is an empty one."""
    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        walker = Walker()
        for batch in batches:
            batch["fingerprint"] = [walker.fingerprint(text or "").tobytes().hex() for text in batch.pop("text")]
            yield batch

    return docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(
        work, "doc_id string, fingerprint string").withColumn("doc_id", F.col("doc_id").cast("long"))


def similar_documents(docs: DataFrame, least: float = 0.6, bands: int = 16) -> DataFrame:
    """Pairs of documents whose fingerprints agree in a band of sampled slots and are alike on the whole.

    Equal fingerprints count as one document, their smallest id. In each bucket all documents
    are compared with one of them, so a large group costs no more than its size. Returns ``a``,
    ``b`` (a > b) and ``likeness``.
    """
    width = 4 * SLOTS // bands
    one = fingerprints(docs).groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    places = one.select("id", "fingerprint", F.explode(F.array(*(
        F.xxhash64(F.lit(i), F.substring("fingerprint", i * width + 1, width)) for i in range(bands)))).alias("bucket"))
    first = places.groupBy("bucket").agg(F.min(F.struct("id", "fingerprint")).alias("first"))
    same = sum((F.substring("fingerprint", 4 * i + 1, 4) == F.substring("first.fingerprint", 4 * i + 1, 4)).cast("int")
               for i in range(SLOTS))
    return (places.join(first, "bucket").where(F.col("id") > F.col("first.id"))
            .select(F.col("id").alias("a"), F.col("first.id").alias("b"), (same / SLOTS).alias("likeness"))
            .where(F.col("likeness") >= least).distinct())


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, a half-replaced copy of it, and the next text, and compare them.

    The copy's last floor(n / 2) letters give way to as many first letters of the next
    document by id, or all it has; the last document is followed by the first. Returns
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``. Null texts are empty, a null id comes first, and rows
    that repeat an id follow each other in the order of their texts.

    The table is cut into ranges of ids. The first row of each is also the end of the one
    before, so each range can be read as a stream.
    """
    lowest = -(1 << 63)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)).alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    spark = docs.sparkSession
    rows, smallest = docs.agg(F.count("*"), F.min("doc_id")).first()
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // 50_000))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 100 * parts)).first()[0]
    bounds = np.array(sorted({smallest, *(cuts or [])} - {None}), np.int64)

    @pandas_udf(IntegerType())
    def part_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(), "right") - 1, dtype="int32")

    @pandas_udf(IntegerType())
    def part_before(ids: pd.Series) -> pd.Series:
        at = np.searchsorted(bounds, ids.to_numpy())
        first = bounds[np.minimum(at, len(bounds) - 1)] == ids.to_numpy()
        return pd.Series(np.where(first, (at - 1) % len(bounds), -1), dtype="int32")

    placed = docs.withColumns({"own": part_of("doc_id"), "before": part_before("doc_id")}).select(
        "doc_id", "text", F.explode(F.array(F.struct(F.col("own").alias("part"), F.lit(False).alias("ends")),
                                            F.struct(F.col("before").alias("part"), F.lit(True).alias("ends")))).alias("p"))
    placed = (placed.select("doc_id", "text", "p.*").where("part >= 0").repartition(parts, "part")
              .sortWithinPartitions("part", "ends", "doc_id", "text"))

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        walker, before = Walker(), None
        for batch in batches:
            found = []
            for doc_id, text, part, ends in batch.itertuples(index=False):
                if ends and (before is None or before[2] != part):
                    continue
                sign = walker.fingerprint(text)
                if before is not None and before[2] == part:
                    old_id, old, _, old_sign = before
                    edited = old[:len(old) - len(old) // 2] + text[:len(old) // 2]
                    edited_sign = walker.fingerprint(edited)
                    found.append((old_id, len(old), hashlib.sha256(edited.encode()).hexdigest(), old_sign.tobytes().hex(),
                                  edited_sign.tobytes().hex(), likeness(old_sign, edited_sign), likeness(old_sign, sign)))
                before = None if ends else (doc_id, text, part, sign)
            yield pd.DataFrame(found, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                                               "near_edited", "near_next"])

    return (placed.select("doc_id", "text", "part", "ends")
            .mapInPandas(work, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                               "edited_fingerprint string, near_edited double, near_next double")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(lowest))))
