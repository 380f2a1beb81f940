"""Training, validation and scoring with Spark ML tree ensembles.

Model inputs are rows with ``transaction_id``, ``fraud_label`` and a
``features`` array of doubles (the ten model features in order), the shape
the oversampler returns.  ``array_to_vector`` turns the array into an ML
vector without a Python UDF.

Defaults: a 100-tree random forest with balanced
class weights and three features tried per split, and 100 rounds of boosted
trees at learning rate 0.1 with fraud rows weighted by the training
negatives-to-positives ratio counted before oversampling.  Spark's learners
are equivalent in purpose, not in numbers: the forest's depth and split
binning are bounded and boosting is first order.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.operators import evaluation as ev
from cardwatch.operators.joins import write_and_read
from cardwatch.operators.sampling import smote, stratified_folds
from cardwatch.session import scratch_path


#: A task of a fit gets at least and at most so many rows, if the table has them.
LEAST_ROWS, MOST_ROWS = 50_000, 500_000


@dataclass(frozen=True)
class ForestConfig:
    trees: int = 100
    max_depth: int = 12
    max_bins: int = 128
    features_per_split: str = "3"
    seed: int = 42
    memory_mb: int = 128


@dataclass(frozen=True)
class BoostingConfig:
    rounds: int = 100
    learning_rate: float = 0.1
    max_depth: int = 6
    max_bins: int = 64
    seed: int = 42


def model_rows(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with label 0 or 1 as (transaction_id, fraud_label, features array)."""
    return features.where(F.col("fraud_label").isin(0, 1)).select(
        "transaction_id", "fraud_label", F.array(*[F.col(c).cast("double") for c in columns]).alias("features"))


def balanced_weights(rows: DataFrame) -> DataFrame:
    """Adds ``weight`` = n / (classes * n_class) for each row's class."""
    counts = rows.groupBy("fraud_label").agg(F.count(F.lit(1)).alias("_n_class"))
    everything = Window.partitionBy()
    weights = counts.select("fraud_label", (F.sum("_n_class").over(everything)
                                            / (F.count(F.lit(1)).over(everything) * F.col("_n_class")))
                            .alias("weight"))
    return rows.join(F.broadcast(weights), "fraud_label").select(*rows.columns, "weight")


def positive_weights(rows: DataFrame, ratio: float | None) -> DataFrame:
    """Adds ``weight``: ``ratio`` for fraud rows, 1 for others."""
    w = F.lit(1.0) if ratio is None else F.when(F.col("fraud_label") == 1, F.lit(float(ratio))).otherwise(1.0)
    return rows.withColumn("weight", w)


def _vectors(rows: DataFrame) -> DataFrame:
    return rows.withColumn("vector", array_to_vector("features")).withColumn(
        "label", F.col("fraud_label").cast("double"))


def even_parts(rows: int, cores: int) -> int:
    """Into how many parts to deal the rows of a fit: all cores get equal shares, small tables use fewer."""
    if rows <= LEAST_ROWS * cores:
        return max(1, -(-rows // LEAST_ROWS))
    return cores * -(-rows // (MOST_ROWS * cores))


def _fit_evenly(learner, rows: DataFrame):
    """Fit on rows dealt out evenly by id.

    A fit passes over its rows hundreds of times, and each pass lasts as long as its busiest core.
    The order by id makes the draws of a forest independent of how the table is stored.
    """
    parts = even_parts(rows.count(), rows.sparkSession.sparkContext.defaultParallelism)
    dealt = _vectors(rows).select("transaction_id", "vector", "label", "weight").repartition(parts, "transaction_id") \
        .sortWithinPartitions("transaction_id").persist(StorageLevel.DISK_ONLY)
    try:
        return learner.fit(dealt)
    finally:
        dealt.unpersist()


def fit_forest(rows: DataFrame, config: ForestConfig = ForestConfig()):
    """Fit a class-weighted random forest on rows carrying a ``weight`` column."""
    return _fit_evenly(RandomForestClassifier(
        featuresCol="vector", labelCol="label", weightCol="weight", numTrees=config.trees,
        maxDepth=config.max_depth, maxBins=config.max_bins, impurity="gini",
        featureSubsetStrategy=config.features_per_split, seed=config.seed, maxMemoryInMB=config.memory_mb), rows)


def fit_boosted(rows: DataFrame, config: BoostingConfig = BoostingConfig()):
    """Fit log-loss gradient-boosted trees on rows carrying a ``weight`` column."""
    return _fit_evenly(GBTClassifier(
        featuresCol="vector", labelCol="label", weightCol="weight", maxIter=config.rounds,
        stepSize=config.learning_rate, maxDepth=config.max_depth, maxBins=config.max_bins,
        lossType="logistic", seed=config.seed), rows)


def score(model, rows: DataFrame) -> DataFrame:
    """Fraud probability and 0/1 prediction (probability above 0.5) per row."""
    scored = model.transform(_vectors(rows))
    probability = vector_to_array("probability")[1]
    return scored.select("transaction_id", "fraud_label", probability.alias("fraud_probability"),
                         (probability > 0.5).cast("int").alias("prediction"))


def as_scored_table(scored: DataFrame, model_name: str) -> DataFrame:
    """Rename scored rows to the evaluation layout (model, label, score, prediction)."""
    return scored.select(F.lit(model_name).alias("model"), "transaction_id", F.col("fraud_label").alias("label"),
                         F.col("fraud_probability").alias("score"), "prediction")


def importances(model, names: Sequence[str], model_name: str, spark) -> DataFrame:
    """The model's impurity importances paired with the feature names (normalised to sum 1)."""
    values = model.featureImportances.toArray().tolist()
    return spark.createDataFrame([(model_name, n, float(v)) for n, v in zip(names, values)],
                                 "model string, feature string, importance double")


def _fit(name: str, rows: DataFrame, ratio: float | None, forest: ForestConfig, boosting: BoostingConfig):
    if name == "random_forest":
        return fit_forest(balanced_weights(rows), forest)
    return fit_boosted(positive_weights(rows, ratio), boosting)


def cross_validate(rows: DataFrame, ratio: float | None, folds: int = 5, seed: int = 42,
                   forest: ForestConfig = ForestConfig(), boosting: BoostingConfig = BoostingConfig(),
                   resample_in_fold: bool = False, features_for_smote: Sequence[str] = (),
                   forests_at_once: int = 2, boosted_at_once: int = 5) -> DataFrame:
    """Per model and fold: fit on the other folds, score the fold.

    With ``resample_in_fold`` the rows are real training rows and each
    training part is oversampled on its own, so validation folds hold only
    real rows; the boosting weight is then recounted per training part.
    Folds and oversampled parts are written once and read by both models, so
    no pass of a fit repeats them and partitions follow the size of the data.
    Both models are fitted side by side from thread pools. Each forest fit may hold
    ``memory_mb`` of split statistics; boosting builds one small tree at a time, so
    more of its fits run at once.
    Columns: model, fold, accuracy, precision, recall, f1.
    """
    spark = rows.sparkSession
    folded = write_and_read(stratified_folds(rows, folds=folds, seed=seed), scratch_path(spark, "folds"))

    def training_part(f: int) -> tuple[DataFrame, float | None]:
        train = folded.where(F.col("fold") != f).drop("fold")
        if not resample_in_fold:
            return train, ratio
        counts = {r.fraud_label: r["count"] for r in train.groupBy("fraud_label").count().collect()}
        columns = [F.col("features")[i].alias(c) for i, c in enumerate(features_for_smote)]
        more = smote(train.select("transaction_id", "fraud_label", *columns), list(features_for_smote)).drop("is_synthetic")
        return (write_and_read(more, scratch_path(spark, "folds")),
                counts.get(0, 0) / counts[1] if counts.get(1) else None)

    parts = [training_part(f) for f in range(folds)]

    def run(task):
        name, f = task
        model = _fit(name, *parts[f], forest, boosting)
        held = folded.where(F.col("fold") == f).drop("fold")
        metrics = ev.class_one_metrics(as_scored_table(score(model, held), name)).collect()[0]
        return (name, f, metrics.accuracy, metrics.precision, metrics.recall, metrics.f1)

    with ThreadPoolExecutor(forests_at_once) as forests, ThreadPoolExecutor(boosted_at_once) as boosted:
        fits = [pool.submit(run, (name, f)) for name, pool in (("random_forest", forests), ("boosted_trees", boosted))
                for f in range(folds)]
        results = [fit.result() for fit in fits]
    return spark.createDataFrame(
        results, "model string, fold int, accuracy double, precision double, recall double, f1 double")
