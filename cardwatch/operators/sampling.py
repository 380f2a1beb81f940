"""Stratified hold-out split, stratified folds and synthetic minority oversampling.

Splits and folds rank the rows of each class by a seeded hash of the row id
and cut at exact quotas, so class counts are exact (unlike ``sampleBy``) and
the assignment depends only on the seed and the ids, never on partitioning.
The per-class ranking uses bucketed running totals (buckets are the top bits
of the hash), so the majority class is not ranked in one task.

SMOTE (Chawla et al., 2002) makes n_majority - n_minority new minority rows,
each on the segment from a minority row x to one of its k nearest minority
neighbours, which :mod:`neighbours` finds over a tree of cells, exactly or within
a stated error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.operators.joins import parts_for
from cardwatch.operators.neighbours import nearest_neighbours
from cardwatch.operators.ordered import hash_bucket, hash_order_key, running_totals

HASH_SCALE = float(1 << 60)


def _class_positions(df: DataFrame, label: str, id_col: str, purpose: str, seed: int) -> DataFrame:
    """Adds ``_pos``: the 0-based position of each row within its class in seeded hash order."""
    key = hash_order_key(F.col(id_col), purpose=purpose, seed=seed)
    keyed = df.withColumn("_h", key).withColumn("_bucket", hash_bucket(F.col("_h"))).withColumn("_one", F.lit(1))
    ranked = running_totals(keyed, [F.col("_h"), F.col(id_col)], ["_one"], partition_by=[label],
                            parts=parts_for(df.count(), df))
    return ranked.withColumnRenamed("before__one", "_pos").drop("_h", "_bucket", "_one")


def holdout_quotas(df: DataFrame, label: str, fraction: float) -> DataFrame:
    """Test rows per class: ceil(fraction * n) shared in proportion to class size.

    Each class gets the floor of its exact share and the leftover rows go to
    the largest remainders (ties to the smaller label).  Integer arithmetic
    throughout; the table has one row per class.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_class"))
    everything = Window.partitionBy()
    n = F.sum("n_class").over(everything)
    test_n = F.ceil(F.lit(fraction) * n)
    with_share = counts.select(label, "n_class", (test_n.cast("decimal(19,0)") * F.col("n_class")).alias("_scaled"),
                               n.alias("_n"), test_n.alias("_test_n"))
    rest = F.col("_scaled") % F.col("_n")
    base = with_share.select("*", ((F.col("_scaled") - rest) / F.col("_n")).cast("long").alias("_floor"), rest.alias("_rem"))
    leftover = F.col("_test_n") - F.sum("_floor").over(everything)
    order = Window.orderBy(F.desc("_rem"), F.asc(label))
    return base.select(label, "n_class",
                       (F.col("_floor") + F.when(F.row_number().over(order) <= leftover, 1).otherwise(0))
                       .cast("long").alias("quota"))


def stratified_split(df: DataFrame, label: str = "fraud_label", id_col: str = "transaction_id",
                     test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``is_test``; exactly ceil(test_fraction * n) rows are test, stratified by class."""
    quotas = F.broadcast(holdout_quotas(df, label, test_fraction).select(label, "quota"))
    ranked = _class_positions(df, label, id_col, "split", seed)
    return (ranked.join(quotas, label).withColumn("is_test", F.col("_pos") < F.col("quota"))
            .select(*df.columns, "is_test"))


def stratified_folds(df: DataFrame, label: str = "fraud_label", id_col: str = "transaction_id",
                     folds: int = 5, seed: int = 42) -> DataFrame:
    """Adds ``fold`` in 0..folds-1; within each class, fold sizes differ by at most one."""
    ranked = _class_positions(df, label, id_col, "fold", seed)
    return ranked.withColumn("fold", (F.col("_pos") % folds).cast("int")).select(*df.columns, "fold")


def class_counts(df: DataFrame, label: str) -> dict[int, int]:
    """Rows per class; one small row per class reaches the driver."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def positive_class_weight(train: DataFrame, label: str = "fraud_label") -> DataFrame:
    """One row: negatives, positives and negatives / positives (NULL without positives)."""
    return train.agg(F.sum((F.col(label) == 0).cast("long")).alias("negatives"),
                     F.sum((F.col(label) == 1).cast("long")).alias("positives")) \
        .select("negatives", "positives",
                F.try_divide(F.col("negatives").cast("double"), F.col("positives")).alias("weight"))


def smote(train: DataFrame, features: Sequence[str], label: str = "fraud_label",
          id_col: str = "transaction_id", k: int = 5, seed: int = 42, exact: bool = True,
          per_bucket: int = 2000) -> DataFrame:
    """Balance the classes with interpolated minority rows.

    Returns every input row (``is_synthetic`` false) plus n_majority -
    n_minority new minority rows with fresh negative ids.  Columns:
    ``transaction_id``, ``is_synthetic``, ``fraud_label``, ``features``
    (array of doubles in ``features`` order).  Fewer than k + 1 minority rows
    raise ``ValueError``.
    """
    counts = class_counts(train, label)
    if len(counts) != 2:
        raise ValueError(f"oversampling needs exactly two classes, found {sorted(counts)}")
    minority = min(counts, key=lambda c: (counts[c], c))
    majority = max(counts, key=lambda c: (counts[c], -c))
    n_min, n_new = counts[minority], counts[majority] - counts[minority]
    if n_min < k + 1:
        raise ValueError(f"oversampling needs at least {k + 1} minority rows, found {n_min}")
    vec = F.array(*[F.col(f).cast("double") for f in features])
    real = train.select(F.col(id_col).alias("transaction_id"), F.lit(False).alias("is_synthetic"),
                        F.col(label).cast("int").alias("fraud_label"), vec.alias("features"))
    if n_new == 0:
        return real
    points = train.where(F.col(label) == minority).select(F.col(id_col).alias("id"), vec.alias("features"))
    neighbours = nearest_neighbours(points, k=k, per_bucket=per_bucket, exact=exact)
    per_row, extra = divmod(n_new, n_min)
    ranked = _class_positions(points.withColumn("_class", F.lit(0)), "_class", "id", "smote", seed)
    copies = (F.lit(per_row) + F.when(F.col("_pos") < extra, 1).otherwise(0)).cast("int")
    draws = (ranked.join(neighbours, "id")
             .select("id", "features", "neighbours", "_pos", F.explode(F.sequence(F.lit(0), copies - 1)).alias("j"))
             .where(copies > 0))
    pick = (hash_order_key(F.col("id"), F.col("j"), purpose="smote-neighbour", seed=seed)
            % F.size("neighbours")).cast("int") + 1
    u = hash_order_key(F.col("id"), F.col("j"), purpose="smote-gap", seed=seed) / F.lit(HASH_SCALE)
    z = F.element_at("neighbours", pick)["nfeatures"]
    synthetic = draws.select(
        (-(F.lit(1) + F.col("_pos") * (per_row + 1) + F.col("j"))).cast("long").alias("transaction_id"),
        F.lit(True).alias("is_synthetic"), F.lit(minority).cast("int").alias("fraud_label"),
        F.zip_with("features", z, lambda a, b: a + u * (b - a)).alias("features"))
    return real.unionByName(synthetic)
