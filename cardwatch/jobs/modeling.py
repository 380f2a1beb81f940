"""Jobs that split, oversample, train, validate, score and explain.

A :class:`TrainingRun` owns one folder below the checkpoint root, named from
the data folder, the state of its files and the model settings.  It writes the
feature table, the split, the oversampled training rows, both fitted models,
their test scores and importances, then a completion marker.  Later jobs, also
in later sessions, load the saved models and tables instead of training again
until the exports change, and scoring jobs read the saved dictionaries and
label statistics.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import GBTClassificationModel, RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import __version__
from cardwatch.jobs import common
from cardwatch.jobs.common import LABELED_CTE
from cardwatch.jobs.features import Workspace, feature_table_in
from cardwatch.operators import evaluation as ev
from cardwatch.operators.joins import broadcast_if_small, write_and_read
from cardwatch.operators.sampling import class_counts, positive_class_weight as weight_of, smote as oversample
from cardwatch.operators.sampling import stratified_folds, stratified_split as split_rows
from cardwatch.operators.timegaps import global_gap
from cardwatch.plans import cleaning, training
from cardwatch.plans.features import MODEL_FEATURES
from cardwatch.plans.labeling import binary_rows
from cardwatch.session import files_version, is_complete, stable_path
from cardwatch.sources.tables import RAW_SCHEMAS, table_path

MODELS = ("random_forest", "boosted_trees")


FEATURE_SLOTS = [f"feature_{i}" for i in range(len(MODEL_FEATURES))]


def as_columns(rows: DataFrame) -> DataFrame:
    """(transaction_id, fraud_label, features array) as one column per model feature, by position.

    Positional names are needed because the row id is itself one of the model features.
    """
    return rows.select("transaction_id", "fraud_label",
                       *[F.col("features")[i].alias(c) for i, c in enumerate(FEATURE_SLOTS)])


class TrainingRun:
    """The stored artefacts of training both models on one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str,
                 forest: training.ForestConfig = training.ForestConfig(),
                 boosting: training.BoostingConfig = training.BoostingConfig(), seed: int = 42):
        self.spark, self.data_dir = spark, data_dir
        self.forest, self.boosting, self.seed = forest, boosting, seed
        tables = files_version(spark, *(table_path(data_dir, name) for name in RAW_SCHEMAS))
        digest = hashlib.sha1(repr((__version__, data_dir, tables, forest, boosting, seed)).encode()).hexdigest()[:16]
        self.root = stable_path(spark, "runs", digest)
        self.ws = Workspace(spark, "run", root=f"{self.root}/tables")
        self.inputs: dict[str, DataFrame] | None = None

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- stages; each is written once and read back afterwards -----------------

    def features(self) -> DataFrame:
        path = f"{self.ws.root}/feature_table"
        if is_complete(self.spark, path):
            return self.spark.read.parquet(path)
        return feature_table_in(self.spark, self.data_dir, self.ws, self.inputs)

    def assignment(self) -> DataFrame:
        """Which labeled rows are test rows; needs no features."""
        path = self.path("assignment")
        if not is_complete(self.spark, path):
            stored = f"{self.ws.root}/labeled_transactions"
            if is_complete(self.spark, stored):
                labeled = self.spark.read.parquet(stored)
            else:
                labeled = self.inputs["labeled"] if self.inputs else common.labeled(self.spark, self.data_dir)
            rows = write_and_read(binary_rows(labeled).select("transaction_id", "fraud_label"), self.path("labels"))
            write_and_read(split_rows(rows, seed=self.seed), path)
        return self.spark.read.parquet(path)

    def split(self) -> DataFrame:
        path = self.path("split")
        if not is_complete(self.spark, path):
            rows = training.model_rows(self.features(), MODEL_FEATURES)
            write_and_read(rows.join(self.assignment().drop("fraud_label"), "transaction_id"), path)
        return self.spark.read.parquet(path)

    def train_rows(self) -> DataFrame:
        return self.split().where(~F.col("is_test")).drop("is_test")

    def test_rows(self) -> DataFrame:
        return self.split().where(F.col("is_test")).drop("is_test")

    def positive_ratio(self) -> float | None:
        counts = class_counts(self.train_rows(), "fraud_label")
        return counts.get(0, 0) / counts[1] if counts.get(1) else None

    def oversampled(self, exact: bool = True) -> DataFrame:
        path = self.path("oversampled" if exact else "oversampled_approx")
        if not is_complete(self.spark, path):
            write_and_read(oversample(as_columns(self.train_rows()), FEATURE_SLOTS, seed=self.seed,
                                      exact=exact), path)
        return self.spark.read.parquet(path)

    def ensure_model(self, name: str) -> None:
        """Fit and save one model, its test scores and importances unless already stored."""
        if is_complete(self.spark, self.path(f"complete/{name}")):
            return
        rows = self.oversampled().drop("is_synthetic")
        if name == "random_forest":
            model = training.fit_forest(training.balanced_weights(rows), self.forest)
        else:
            model = training.fit_boosted(training.positive_weights(rows, self.positive_ratio()), self.boosting)
        model.write().overwrite().save(self.path(f"models/{name}"))
        write_and_read(training.score(model, self.test_rows()), self.path(f"scores/{name}"))
        write_and_read(training.importances(model, MODEL_FEATURES, name, self.spark), self.path(f"importances/{name}"))
        write_and_read(self.spark.range(1), self.path(f"complete/{name}"))

    def ensure_models(self) -> None:
        """Both models, fitted side by side on the same stored rows."""
        self.oversampled()
        with ThreadPoolExecutor(len(MODELS)) as pool:
            list(pool.map(self.ensure_model, MODELS))

    def model(self, name: str):
        self.ensure_model(name)
        loader = RandomForestClassificationModel if name == "random_forest" else GBTClassificationModel
        return loader.load(self.path(f"models/{name}"))

    def scores(self, name: str) -> DataFrame:
        self.ensure_model(name)
        return self.spark.read.parquet(self.path(f"scores/{name}"))

    def importances(self) -> DataFrame:
        self.ensure_models()
        return self.spark.read.parquet(*[self.path(f"importances/{name}") for name in MODELS])

    def cross_validation(self) -> DataFrame:
        path = self.path("cross_validation")
        if not is_complete(self.spark, path):
            rows = self.oversampled().drop("is_synthetic")
            write_and_read(training.cross_validate(rows, self.positive_ratio(), seed=self.seed,
                                                   forest=self.forest, boosting=self.boosting), path)
        return self.spark.read.parquet(path)

    def scored_test_table(self) -> DataFrame:
        return training.as_scored_table(self.scores("random_forest"), "random_forest").unionByName(
            training.as_scored_table(self.scores("boosted_trees"), "boosted_trees"))


# --- split, folds, weights and oversampling -----------------------------------

def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 hold-out split of model rows with exact per-class test quotas."""
    return TrainingRun(spark, data_dir).assignment()


# Rows with label 0/1 ranked per class by the seeded hash; exact test quotas by largest remainder.
SPLIT_CTE = LABELED_CTE + r""",
model_rows AS (SELECT transaction_id, fraud_label FROM labeled WHERE fraud_label IN (0, 1)),
class_sizes AS (SELECT fraud_label, count(*) AS n_class FROM model_rows GROUP BY fraud_label),
totals AS (SELECT sum(n_class) AS n, CAST(ceil(0.2 * sum(n_class)) AS BIGINT) AS test_n FROM class_sizes),
shares AS (SELECT c.fraud_label, (t.test_n * c.n_class) // t.n AS base, (t.test_n * c.n_class) % t.n AS rem,
                  t.test_n FROM class_sizes c, totals t),
quotas AS (SELECT fraud_label, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, fraud_label)
                                             <= test_n - sum(base) OVER () THEN 1 ELSE 0 END AS quota
           FROM shares),
split AS (
  SELECT r.transaction_id, r.fraud_label,
         row_number() OVER (PARTITION BY r.fraud_label
                            ORDER BY substr(md5('split:42:' || CAST(r.transaction_id AS VARCHAR)), 1, 15),
                                     r.transaction_id) - 1 < q.quota AS is_test
  FROM model_rows r JOIN quotas q USING (fraud_label)
)"""

STRATIFIED_SPLIT_SQL = "WITH" + SPLIT_CTE + "\nSELECT transaction_id, fraud_label, is_test FROM split"


def stratified_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded five-fold assignment of the training rows, class shares kept in each fold."""
    train = TrainingRun(spark, data_dir).assignment().where(~F.col("is_test"))
    return stratified_folds(train, folds=5, seed=42).select("transaction_id", "fraud_label", "fold")


STRATIFIED_KFOLD_SQL = "WITH" + SPLIT_CTE + r"""
SELECT transaction_id, fraud_label,
       CAST((row_number() OVER (PARTITION BY fraud_label
                                ORDER BY substr(md5('fold:42:' || CAST(transaction_id AS VARCHAR)), 1, 15),
                                         transaction_id) - 1) % 5 AS INT) AS fold
FROM split WHERE NOT is_test
"""


def positive_class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training negatives over positives, counted before oversampling."""
    return weight_of(TrainingRun(spark, data_dir).assignment().where(~F.col("is_test")))


POSITIVE_CLASS_WEIGHT_SQL = "WITH" + SPLIT_CTE + r"""
SELECT count(*) FILTER (WHERE fraud_label = 0) AS negatives, count(*) FILTER (WHERE fraud_label = 1) AS positives,
       CASE WHEN count(*) FILTER (WHERE fraud_label = 1) > 0
            THEN count(*) FILTER (WHERE fraud_label = 0) / count(*) FILTER (WHERE fraud_label = 1) END AS weight
FROM split WHERE NOT is_test
"""


def smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows plus interpolated fraud rows until both classes are equal (exact neighbours)."""
    return TrainingRun(spark, data_dir).oversampled(exact=True)


def smote_approx_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """As smote, with neighbours searched in adjacent buckets only (approximate)."""
    return TrainingRun(spark, data_dir).oversampled(exact=False)


def leakage_free_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card and merchant label statistics fitted on training rows only, applied to all rows."""
    run = TrainingRun(spark, data_dir)
    rows = run.features().where(F.col("fraud_label").isin(0, 1)) \
        .select("transaction_id", "fraud_label", "card_id", "amount", "merchant_id_encoded")
    # Both statistics and the result read these rows, so they are joined once.
    rows = run.ws.materialize(rows.join(run.assignment().select("transaction_id", "is_test"), "transaction_id"), "split_rows")
    train = rows.where(~F.col("is_test"))
    cards = broadcast_if_small(run.ws.materialize(
        train.groupBy("card_id").agg(F.sum(F.col("fraud_label").cast("long")).alias("fraud_count"),
                                     F.avg("amount").alias("mean_transaction"),
                                     F.stddev_samp("amount").alias("std_transaction"),
                                     F.max("amount").alias("max_transaction")), "train_card_statistics"))
    merchants = broadcast_if_small(run.ws.materialize(
        train.groupBy("merchant_id_encoded").agg(F.avg(F.col("fraud_label").cast("double"))
                                                 .alias("merchant_fraud_rate")), "train_merchant_rates"))
    return (rows.join(cards, "card_id", "left").join(merchants, "merchant_id_encoded", "left")
            .select("transaction_id", "fraud_label", "is_test",
                    F.coalesce("fraud_count", F.lit(0)).cast("long").alias("fraud_count"),
                    "mean_transaction", "std_transaction", "max_transaction",
                    F.coalesce("merchant_fraud_rate", F.lit(0.0)).alias("merchant_fraud_rate")))


LEAKAGE_FREE_FEATURE_TABLE_SQL = "WITH" + SPLIT_CTE + r""",
rows AS (SELECT l.transaction_id, l.fraud_label, l.card_id, l.amount, l.merchant_id, s.is_test
         FROM labeled l JOIN split s USING (transaction_id)),
train AS (SELECT * FROM rows WHERE NOT is_test),
card_stats AS (SELECT card_id, CAST(sum(fraud_label) AS BIGINT) AS fraud_count, avg(amount) AS mean_transaction,
                      stddev_samp(amount) AS std_transaction, max(amount) AS max_transaction
               FROM train GROUP BY card_id),
merchant_stats AS (SELECT merchant_id, avg(fraud_label) AS merchant_fraud_rate FROM train GROUP BY merchant_id)
SELECT r.transaction_id, r.fraud_label, r.is_test, coalesce(c.fraud_count, 0) AS fraud_count,
       c.mean_transaction, c.std_transaction, c.max_transaction,
       coalesce(m.merchant_fraud_rate, 0.0) AS merchant_fraud_rate
FROM rows r LEFT JOIN card_stats c USING (card_id) LEFT JOIN merchant_stats m USING (merchant_id)
"""


# --- models -----------------------------------------------------------------------

def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row fraud probabilities of the 100-tree, class-weighted forest."""
    return TrainingRun(spark, data_dir).scores("random_forest")


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row fraud probabilities of 100 rounds of fraud-weighted boosted trees."""
    return TrainingRun(spark, data_dir).scores("boosted_trees")


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each model feature in both fitted models."""
    return TrainingRun(spark, data_dir).importances()


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold stratified accuracy of both models on the oversampled training rows."""
    return TrainingRun(spark, data_dir).cross_validation().select("model", "fold", "accuracy")


def cross_validate_resample_in_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold validation where each training part is oversampled on its own."""
    run = TrainingRun(spark, data_dir)
    path = run.path("cross_validation_resampled")
    if not is_complete(spark, path):
        write_and_read(training.cross_validate(run.train_rows(), None, seed=42, forest=run.forest,
                                               boosting=run.boosting, resample_in_fold=True,
                                               features_for_smote=FEATURE_SLOTS), path)
    return spark.read.parquet(path)


def evaluation_tables(run: TrainingRun) -> dict[str, DataFrame]:
    """Test metrics, curves and confusion counts of both models."""
    run.ensure_models()
    scored = run.scored_test_table()
    return {"metrics": ev.model_comparison(scored), "roc_curve": ev.roc_curve(scored),
            "pr_curve": ev.pr_curve(scored), "confusion_matrix": ev.confusion_matrix(scored),
            "classification_report": ev.classification_report(scored)}


def train_and_evaluate_run(run: TrainingRun) -> DataFrame:
    """Metrics of both models on the test rows with their cross-validation summary; writes reports."""
    tables = evaluation_tables(run)
    for name, df in tables.items():
        write_and_read(df, run.path(f"reports/{name}"))
    write_and_read(run.importances(), run.path("reports/importances"))
    cv = ev.cv_summary(run.cross_validation().select("model", "fold", "accuracy"))
    metrics = run.spark.read.parquet(run.path("reports/metrics"))
    return (metrics.join(cv, "model", "left")
            .select("model", "accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc",
                    F.col("mean_accuracy").alias("cv_mean"), F.col("std_accuracy").alias("cv_std")))


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, oversample, validate, train both models and report their test metrics."""
    return train_and_evaluate_run(TrainingRun(spark, data_dir))


# --- scoring -------------------------------------------------------------------------

def model_features_for(run: TrainingRun, rows: DataFrame, gaps: DataFrame) -> DataFrame:
    """Build the ten model features for new rows with the stored dictionary and label statistics.

    ``rows`` carries transaction_id, card_id and the raw categorical columns;
    ``gaps`` carries transaction_id and time_since_last_transaction.  Values
    unseen at fitting get the dictionary size as code; cards and merchants
    without labeled rows get 0 for their label statistics and mean amount.
    """
    run.features()
    dictionary = run.spark.read.parquet(f"{run.ws.root}/dictionary_transactions")
    encoded = cleaning.encoding_mapping(rows, dictionary).select(
        "transaction_id", *[f"{c}_encoded" for c in cleaning.TRANSACTION_ENCODED])
    cards = broadcast_if_small(run.spark.read.parquet(f"{run.ws.root}/card_statistics"))
    rates = broadcast_if_small(run.spark.read.parquet(f"{run.ws.root}/merchant_rates"))
    assembled = (rows.select("transaction_id", "card_id").join(encoded, "transaction_id")
                 .join(cards, "card_id", "left").join(rates, "merchant_id_encoded", "left")
                 .join(gaps, "transaction_id", "left"))
    filled = {"merchant_fraud_rate": 0.0, "fraud_count": 0, "mean_transaction": 0.0,
              "time_since_last_transaction": 0.0}
    return assembled.select(
        "transaction_id", F.lit(None).cast("int").alias("fraud_label"),
        F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(float(filled.get(c, 0.0)))) for c in MODEL_FEATURES])
        .alias("features"))


def score_unlabeled_transactions(spark: SparkSession, data_dir: str, run: TrainingRun | None = None) -> DataFrame:
    """Score every unlabeled valid transaction with the saved forest of ``run`` (default settings if omitted)."""
    run = run or TrainingRun(spark, data_dir)
    txns = common.valid_transactions(spark, data_dir)
    labels = common.valid_labels(spark, data_dir)
    unlabeled = txns.join(labels, txns["id"] == labels["transaction_id"], "left_anti") \
        .withColumnRenamed("id", "transaction_id")
    gaps = global_gap(txns.select(F.col("id").alias("transaction_id"), "date"), "date", "transaction_id")
    features = model_features_for(run, unlabeled, gaps.select("transaction_id", "time_since_last_transaction"))
    scored = training.score(run.model("random_forest"), features)
    out = run.ws.materialize(scored.select("transaction_id", "fraud_probability", "prediction"),
                             "unlabeled_scores")
    return out
