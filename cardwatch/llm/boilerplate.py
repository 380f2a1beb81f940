"""Removal of lines that many sites share, found by distinct-site sketches per line."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.components import stored

#: Registers of a sketch (as a power of two) and the relative error allowed for, three standard errors.
SKETCH_BITS = 10
MARGIN = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)


def _lines(docs: DataFrame) -> DataFrame:
    """(doc, site, position, line key) of each line that isn't blank; a key is 96 bits of hash."""
    line = F.trim(F.col("line"))
    return (docs.select("doc", "site", F.posexplode(F.split("text", "\n")).alias("position", "line"))
            .where(F.length(line) > 0)
            .select("doc", "site", "position", F.struct(F.xxhash64(line).alias("x"), F.hash(line).alias("y")).alias("line")))


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Keys of the lines found on at least ``min_sites`` sites, with the first place that has each.

    Sketches of the sites are built per task and merged. Where an estimate lies within its
    error of the limit, the line's sites are counted exactly.
    """
    spread = stored(lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
        F.count("*").alias("places"), F.min(F.struct("doc", "position")).alias("first"))
        .where((F.col("places") >= min_sites) & (F.col("sites") >= int(min_sites * (1 - MARGIN)))))
    sure = F.col("sites") > min_sites * (1 + MARGIN)
    near = (lines.where(F.col("site").isNotNull()).join(spread.where(~sure).select("line"), "line", "left_semi")
            .groupBy("line", "site").agg(F.lit(1)).groupBy("line").count().where(F.col("count") >= min_sites))
    return spread.where(sure).select("line", "first").union(
        spread.where(~sure).join(near, "line", "left_semi").select("line", "first"))


def remove_shared_lines(docs: DataFrame, min_sites: int = 8, id_column: str = "doc_id", text_column: str = "text",
                        site_column: str = "source") -> DataFrame:
    """Take lines that at least ``min_sites`` distinct sites hold out of all documents but the first.

    Lines are compared without surrounding spaces. The place with the smallest id and then
    the smallest position keeps its line, so the table as a whole loses no text, and the
    first of several copies of a document stays whole. Returns the table with the shortened
    text and a column ``removed_lines``, which replaces one of that name; every row stays, if
    need be with an empty text.

    A null text stays null. A null site doesn't count as a site, and a row with a null id
    keeps its text. Rows that repeat an id lose the same lines.
    """
    lines = _lines(docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("doc"), F.col(site_column).alias("site"), F.col(text_column).alias("text")))
    shared = stored(shared_lines(lines, min_sites))
    places = "removed_" + uuid.uuid4().hex  # a name that the table doesn't have
    removed = (lines.join(shared, "line").where(F.struct("doc", "position") != F.col("first"))
               .groupBy(F.col("doc").alias(f"{places}_doc")).agg(F.collect_set("position").alias(places)))
    joined = docs.join(removed, F.col(id_column) == F.col(f"{places}_doc"), "left")
    shorter = F.array_join(F.filter(F.split(text_column, "\n"), lambda _, i: ~F.array_contains(places, i)), "\n")
    return (joined.withColumn(text_column, F.when(F.col(places).isNull(), F.col(text_column)).otherwise(shorter))
            .withColumn("removed_lines", F.coalesce(F.array_size(places), F.lit(0)))
            .select(*[c for c in docs.columns if c != "removed_lines"], "removed_lines"))
