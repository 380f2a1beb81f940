"""End-to-end jobs: the exploration block and the whole fraud-detection run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.jobs import common, modeling
from cardwatch.operators.profile import correlation_matrix, table_profile
from cardwatch.operators.stats import gaussian_kde, histogram
from cardwatch.plans import reports
from cardwatch.plans.labeling import labeled_transactions
from cardwatch.sources import ingest


def exploration_tables(features: DataFrame) -> dict[str, DataFrame]:
    """The exploration block over the feature table: profile, classes, amounts, correlations, hours."""
    numeric = [c for c, t in features.dtypes if c != "date" and t in ("int", "bigint", "double")]
    return {
        "table_profile": table_profile(features),
        "class_counts": reports.class_counts(features),
        "amount_histogram": histogram(features, "amount", bins=50),
        "amount_kde": gaussian_kde(features, "amount", points=200, bins=50),
        "correlation_matrix": correlation_matrix(features, numeric),
        "hourly_class_counts": reports.hourly_class_counts(features),
    }


def _write_all(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each table below ``root``; return (section, rows, path) for what was written."""
    written = []
    for name, df in tables.items():
        path = f"{root}/{name}"
        df.write.mode("overwrite").parquet(path)
        written.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(written, "section string, rows bigint, path string")


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exploration tables of the feature table together; list them with their sizes."""
    run = modeling.TrainingRun(spark, data_dir)
    return _write_all(spark, exploration_tables(run.features()), run.path("exploration"))


def fraud_detection_run(spark: SparkSession, data_dir: str, forest=None, boosting=None) -> DataFrame:
    """The whole job from raw exports to reports.

    Ingests and validates the five exports (quarantines written), cleans and
    joins them into the feature table, writes the exploration tables, splits,
    oversamples, cross-validates and trains both models, scores the test rows
    and writes metrics, curves, confusion counts and importances.  Returns one
    row of test metrics per model.  ``forest`` and ``boosting`` override the
    default model settings.
    """
    settings = {k: v for k, v in (("forest", forest), ("boosting", boosting)) if v is not None}
    run = modeling.TrainingRun(spark, data_dir, **settings)
    typed = {}
    for name, fn in (("card_txns", ingest.ingest_transactions), ("fraud_labels", ingest.ingest_fraud_labels),
                     ("cardholders", ingest.ingest_cardholders), ("cards", ingest.ingest_cards),
                     ("mcc_codes", ingest.ingest_mcc_codes)):
        typed[name] = ingest.write_ingested(fn(common.raw(spark, data_dir, name)), run.path(f"ingest/{name}")).valid
    run.inputs = {"labeled": labeled_transactions(typed["card_txns"], typed["fraud_labels"]),
                  "cardholders": typed["cardholders"], "cards": typed["cards"]}
    _write_all(spark, exploration_tables(run.features()), run.path("exploration"))
    metrics = modeling.train_and_evaluate_run(run)
    return metrics.select("model", *[F.col(c).cast("double") for c in
                                     ("accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc",
                                      "cv_mean", "cv_std")])
