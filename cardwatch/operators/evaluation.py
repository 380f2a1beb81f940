"""Model evaluation over a scored table.

A scored table has one row per scored example with columns ``model``,
``label`` (0 or 1), ``score`` (the fraud probability) and ``prediction``
(0 or 1).  Every metric is computed per model.

Curves need, for each distinct score, the positives and negatives scoring at
least that much.  Rows are first reduced to one row per (model, score) with
their positive and negative counts (combined map-side); the running totals
over scores in descending order come from :func:`ordered.running_totals`
with quantile buckets, so no model's scores are sorted in one task.  The
neighbouring point a curve needs (the next point for ROC thinning, the
previous point for a trapezoid) is found by an equi-join on the point index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.operators.ordered import running_totals, with_quantile_buckets


def _pos() -> F.Column:
    return (F.col("label") == 1).cast("long")


def _neg() -> F.Column:
    return (F.col("label") == 0).cast("long")


def accuracy(scored: DataFrame) -> DataFrame:
    """Rows and share of correct predictions per model."""
    return scored.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))


def _confusion_counts(scored: DataFrame) -> DataFrame:
    p, y = F.col("prediction"), F.col("label")
    return scored.groupBy("model").agg(
        F.sum(((y == 1) & (p == 1)).cast("long")).alias("tp"),
        F.sum(((y == 0) & (p == 1)).cast("long")).alias("fp"),
        F.sum(((y == 1) & (p == 0)).cast("long")).alias("fn"),
        F.sum(((y == 0) & (p == 0)).cast("long")).alias("tn"))


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Rows per model, actual label and predicted label; empty cells count 0."""
    counts = scored.groupBy("model", "label", "prediction").agg(F.count(F.lit(1)).alias("rows"))
    cells = F.array(*[F.struct(F.lit(a).alias("label"), F.lit(b).alias("prediction"))
                      for a in (0, 1) for b in (0, 1)])
    grid = scored.select("model").distinct().select("model", F.explode(cells).alias("c")) \
        .select("model", "c.label", "c.prediction")
    return (grid.join(counts, ["model", "label", "prediction"], "left")
            .select("model", F.col("label").cast("int"), F.col("prediction").cast("int"),
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def _ratio(a: F.Column, b: F.Column) -> F.Column:
    return F.when(b > 0, a / b).otherwise(F.lit(0.0))


def _f1(p: F.Column, r: F.Column) -> F.Column:
    return F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))


def class_one_metrics(scored: DataFrame) -> DataFrame:
    """Per model: rows, accuracy, and precision, recall and F1 of class 1 (0 on a zero divisor)."""
    c = _confusion_counts(scored)
    rows = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return c.select("model", rows.alias("rows"),
                    ((F.col("tp") + F.col("tn")) / rows).alias("accuracy"),
                    precision.alias("precision"), recall.alias("recall"), _f1(precision, recall).alias("f1"))


def classification_report(scored: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, plus accuracy, macro and weighted averages.

    Five rows per model: '0', '1', 'accuracy', 'macro avg', 'weighted avg'.
    """
    c = _confusion_counts(scored)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1, f1_0 = _f1(p1, r1), _f1(p0, r0)
    s1, s0 = tp + fn, tn + fp
    acc = (tp + tn) / n
    rows = F.array(
        F.struct(F.lit("0").alias("class_name"), p0.alias("precision"), r0.alias("recall"),
                 f1_0.alias("f1"), s0.alias("support")),
        F.struct(F.lit("1").alias("class_name"), p1.alias("precision"), r1.alias("recall"),
                 f1_1.alias("f1"), s1.alias("support")),
        F.struct(F.lit("accuracy").alias("class_name"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), acc.alias("f1"), n.alias("support")),
        F.struct(F.lit("macro avg").alias("class_name"), ((p0 + p1) / 2).alias("precision"),
                 ((r0 + r1) / 2).alias("recall"), ((f1_0 + f1_1) / 2).alias("f1"), n.alias("support")),
        F.struct(F.lit("weighted avg").alias("class_name"), ((p0 * s0 + p1 * s1) / n).alias("precision"),
                 ((r0 * s0 + r1 * s1) / n).alias("recall"), ((f1_0 * s0 + f1_1 * s1) / n).alias("f1"),
                 n.alias("support")))
    return c.select("model", F.explode(rows).alias("r")).select(
        "model", "r.class_name", "r.precision", "r.recall", "r.f1", F.col("r.support").cast("long").alias("support"))


def score_points(scored: DataFrame) -> DataFrame:
    """One row per (model, distinct score), highest score first.

    Columns: model, score, pos, neg, idx (0-based position in descending
    score order), tp and fp (positives and negatives scoring at least this
    much), and the model's totals P, N and point count m.
    """
    per_score = (scored.groupBy("model", "score")
                 .agg(F.sum(_pos()).alias("pos"), F.sum(_neg()).alias("neg"))
                 .withColumn("_one", F.lit(1)))
    bucketed = with_quantile_buckets(per_score, F.col("score"), partition_by=["model"], descending=True)
    ranked = running_totals(bucketed, [F.desc("score")], ["pos", "neg", "_one"], partition_by=["model"])
    totals = per_score.groupBy("model").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                                            F.count(F.lit(1)).alias("m"))
    return (ranked.join(totals, "model")
            .select("model", "score", "pos", "neg", F.col("before__one").alias("idx"),
                    (F.col("before_pos") + F.col("pos")).alias("tp"),
                    (F.col("before_neg") + F.col("neg")).alias("fp"), "P", "N", "m"))


def roc_curve(scored: DataFrame) -> DataFrame:
    """ROC points per model: threshold, false and true positive rates.

    Interior points where both the true- and false-positive counts are
    collinear with their neighbours are dropped; the point (0, 0) with a NULL
    threshold comes first.
    """
    pts = score_points(scored)
    nxt = pts.select("model", (F.col("idx") - 1).alias("idx"), F.col("pos").alias("next_pos"),
                     F.col("neg").alias("next_neg"))
    joined = pts.join(nxt, ["model", "idx"], "left")
    keep = ((F.col("idx") == 0) | (F.col("idx") == F.col("m") - 1)
            | (F.col("next_pos") != F.col("pos")) | (F.col("next_neg") != F.col("neg")))
    curve = joined.where(keep).select(
        "model", F.col("score").alias("threshold"),
        F.try_divide(F.col("fp").cast("double"), F.col("N")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.col("P")).alias("tpr"))
    origin = pts.select("model").distinct().select(
        "model", F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(curve)


def roc_auc(scored: DataFrame) -> DataFrame:
    """Area under the ROC curve per model: the chance a positive outscores a negative,
    ties counting one half.  NULL without positives or negatives."""
    pts = score_points(scored)
    pairs = F.col("neg") * ((F.col("tp") - F.col("pos")) + F.col("pos") / 2.0)
    return pts.groupBy("model").agg(
        F.when((F.first("P") > 0) & (F.first("N") > 0),
               F.sum(pairs) / (F.first("P").cast("double") * F.first("N"))).alias("roc_auc"))


def pr_curve(scored: DataFrame) -> DataFrame:
    """Precision and recall at each distinct score threshold, plus the point (recall 0, precision 1)."""
    pts = score_points(scored)
    curve = pts.select("model", F.col("score").alias("threshold"),
                       (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                       F.when(F.col("P") > 0, F.col("tp") / F.col("P")).otherwise(F.lit(1.0)).alias("recall"))
    end = pts.select("model").distinct().select(
        "model", F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"))
    return curve.unionByName(end)


def threshold_report(scored: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Precision, recall and F1 of class 1 per model if rows are flagged from each threshold on.

    ``flagged`` counts the rows with score >= threshold, ``caught`` those of them with label 1.
    Each ratio is 0 where its divisor is 0. All thresholds are counted in one aggregation.
    """
    def counts(t: float) -> F.Column:
        hit = F.col("score") >= F.lit(float(t))
        return F.struct(F.lit(float(t)).alias("threshold"), F.count_if(hit).alias("flagged"),
                        F.count_if(hit & (F.col("label") == 1)).alias("caught"))

    found = scored.groupBy("model").agg(F.array(*map(counts, thresholds)).alias("t"), F.count_if(F.col("label") == 1).alias("positives"))
    ratio = lambda a, b: F.coalesce(F.try_divide(F.col(a).cast("double"), b), F.lit(0.0))
    return (found.select("model", "positives", F.explode("t").alias("t")).select("model", "positives", "t.*")
            .select("model", "threshold", "flagged", "caught", ratio("caught", F.col("flagged")).alias("precision"),
                    ratio("caught", F.col("positives")).alias("recall"),
                    (2 * ratio("caught", F.col("flagged") + F.col("positives"))).alias("f1")))


def pr_auc(scored: DataFrame) -> DataFrame:
    """Trapezoid area under the precision-recall curve, points taken in threshold order
    from the (0, 1) end point; NULL without positives.  Not average precision."""
    pts = score_points(scored).select(
        "model", "idx", "P", (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("point_precision"),
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).otherwise(F.lit(1.0)).alias("point_recall"))
    prev = pts.select("model", (F.col("idx") + 1).alias("idx"), F.col("point_precision").alias("prev_precision"),
                      F.col("point_recall").alias("prev_recall"))
    joined = pts.join(prev, ["model", "idx"], "left") \
        .withColumn("prev_precision", F.coalesce("prev_precision", F.lit(1.0))) \
        .withColumn("prev_recall", F.coalesce("prev_recall", F.lit(0.0)))
    area = ((F.col("point_recall") - F.col("prev_recall"))
            * (F.col("point_precision") + F.col("prev_precision")) / 2.0)
    return joined.groupBy("model").agg(F.when(F.first("P") > 0, F.sum(area)).alias("pr_auc"))


def approx_roc_auc(scored: DataFrame, bins: int = 100_000) -> DataFrame:
    """ROC area from scores binned into ``bins`` equal-width bins per model.

    Pairs in one bin count one half, so no global sort of scores is needed;
    the per-bin table is bounded by ``bins`` rows per model.  Columns: model,
    rows, roc_auc (NULL without positives or negatives).
    """
    bounds = scored.groupBy("model").agg(F.min("score").alias("_lo"), F.max("score").alias("_hi"))
    width = F.when(F.col("_hi") > F.col("_lo"), (F.col("_hi") - F.col("_lo")) / bins).otherwise(F.lit(1.0))
    binned = (scored.join(F.broadcast(bounds), "model")
              .withColumn("_bin", F.least(F.floor((F.col("score") - F.col("_lo")) / width), F.lit(bins - 1))))
    per_bin = binned.groupBy("model", "_bin").agg(F.sum(_pos()).alias("pos"), F.sum(_neg()).alias("neg"))
    above = Window.partitionBy("model").orderBy(F.desc("_bin")).rowsBetween(Window.unboundedPreceding, -1)
    with_above = per_bin.withColumn("pos_above", F.coalesce(F.sum("pos").over(above), F.lit(0)))
    pairs = F.col("neg") * (F.col("pos_above") + F.col("pos") / 2.0)
    auc = with_above.groupBy("model").agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.sum(pairs).alias("_pairs"))
    rows = scored.groupBy("model").agg(F.count(F.lit(1)).alias("rows"))
    return auc.join(rows, "model").select(
        "model", "rows",
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_pairs") / (F.col("P").cast("double") * F.col("N"))).alias("roc_auc"))


def model_comparison(scored: DataFrame) -> DataFrame:
    """One row of headline metrics per model: rows, accuracy, class-1 precision,
    recall and F1, ROC area and PR area."""
    return (class_one_metrics(scored)
            .join(roc_auc(scored), "model", "left")
            .join(pr_auc(scored), "model", "left")
            .select("model", "rows", "accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc"))


def fold_accuracy(scored_folds: DataFrame) -> DataFrame:
    """Accuracy per model and fold of a scored table with a ``fold`` column."""
    return scored_folds.groupBy("model", "fold").agg(
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))


def cv_summary(fold_scores: DataFrame) -> DataFrame:
    """Per model: folds, mean fold accuracy and population deviation of fold accuracies."""
    return fold_scores.groupBy("model").agg(
        F.count(F.lit(1)).cast("int").alias("folds"),
        F.avg("accuracy").alias("mean_accuracy"),
        F.stddev_pop("accuracy").alias("std_accuracy"))


def rank_importances(importances: DataFrame) -> DataFrame:
    """Rank each model's features by importance, largest first, ties by feature name.

    The window is partitioned by model; each partition holds one row per
    feature, so it is bounded by the number of features.
    """
    w = Window.partitionBy("model").orderBy(F.desc("importance"), F.asc("feature"))
    return importances.select("model", "feature", "importance", F.row_number().over(w).cast("int").alias("rank"))


def melt_importances(wide: DataFrame, models: Sequence[str], id_column: str = "feature") -> DataFrame:
    """Reshape one importance column per model into rows (feature, model, importance)."""
    return wide.unpivot([id_column], list(models), "model", "importance") \
        .select(F.col(id_column).alias("feature"), "model", F.col("importance").cast("double"))
