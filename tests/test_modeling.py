"""Model checks with small ensembles: probabilities, importances, held-out signal, stored runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardwatch.jobs import modeling
from cardwatch.operators import evaluation as ev
from cardwatch.plans import training
from cardwatch.plans.features import MODEL_FEATURES
from cardwatch.session import is_complete
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def run(spark):
    return modeling.TrainingRun(spark, data_dir("sf0.001"), forest=training.ForestConfig(trees=10, max_depth=6),
                                boosting=training.BoostingConfig(rounds=10, max_depth=3))


def test_a_model_is_fitted_without_the_other(spark, run):
    run.scores("random_forest")
    assert is_complete(spark, run.path("models/random_forest/metadata"))
    assert not is_complete(spark, run.path("models/boosted_trees/metadata"))


def test_fits_share_rows_evenly_among_cores():
    assert training.even_parts(0, 12) == 1 and training.even_parts(120_000, 12) == 3
    assert training.even_parts(5_000_000, 12) == 12 and training.even_parts(50_000_000, 12) == 108


def test_split_counts_exact(run):
    split = run.split()
    n = split.count()
    test = split.where("is_test").count()
    assert test == -(-n // 5)
    counts = {r.fraud_label: r["count"] for r in split.groupBy("fraud_label").count().collect()}
    test_pos = split.where("is_test AND fraud_label = 1").count()
    share = test * counts[1] / n
    assert int(share) <= test_pos <= int(share) + 1


def test_oversampled_classes_equal_and_test_rows_untouched(run):
    over = run.oversampled()
    counts = {r.fraud_label: r["count"] for r in over.groupBy("fraud_label").count().collect()}
    assert counts[0] == counts[1]
    test_ids = run.test_rows().select("transaction_id")
    assert over.join(test_ids, "transaction_id").count() == 0
    assert over.where(~F.col("is_synthetic")).count() == run.train_rows().count()


def test_probabilities_and_predictions(run):
    for name in ("random_forest", "boosted_trees"):
        scores = run.scores(name)
        bad = scores.where((F.col("fraud_probability") < 0) | (F.col("fraud_probability") > 1)
                           | (F.col("prediction") != (F.col("fraud_probability") > 0.5).cast("int")))
        assert bad.count() == 0
        assert scores.count() == run.test_rows().count()


def test_importances_sum_to_one(run):
    for r in run.importances().groupBy("model").agg(F.sum("importance").alias("s"), F.count("*").alias("n")).collect():
        assert r.n == len(MODEL_FEATURES) and r.s == pytest.approx(1.0)


def test_models_find_signal_on_held_out_rows(run):
    auc = {r.model: r.roc_auc for r in ev.roc_auc(run.scored_test_table()).collect()}
    assert auc["random_forest"] > 0.5 and auc["boosted_trees"] > 0.5


def test_saved_model_reloads(run):
    model = run.model("random_forest")
    assert model.getNumTrees == 10


def test_fraud_detection_run_reports_both_models(spark):
    from cardwatch.jobs import pipeline
    rows = pipeline.fraud_detection_run(spark, data_dir("sf0.001"), forest=training.ForestConfig(trees=5, max_depth=4),
                                        boosting=training.BoostingConfig(rounds=5, max_depth=3)).collect()
    assert sorted(r.model for r in rows) == ["boosted_trees", "random_forest"]
    for r in rows:
        for value in (r.accuracy, r.precision, r.recall, r.f1, r.roc_auc, r.pr_auc, r.cv_mean, r.cv_std):
            assert 0.0 <= value <= 1.0


@pytest.mark.parametrize("name", ["stratified_split", "stratified_kfold", "positive_class_weight",
                                  "leakage_free_feature_table"])
def test_split_jobs_match_sql(spark, duck_small, name):
    from tests.compare import assert_same_rows
    actual = getattr(modeling, name)(spark, data_dir("sf0.01")).toPandas()
    expected = duck_small.sql(getattr(modeling, name.upper() + "_SQL")).df()
    assert_same_rows(actual, expected)


def test_scores_every_unlabeled_transaction(spark, run):
    scored = modeling.score_unlabeled_transactions(spark, data_dir("sf0.001"), run=run)
    unlabeled = modeling.common.valid_transactions(spark, data_dir("sf0.001")).join(
        modeling.common.valid_labels(spark, data_dir("sf0.001")).withColumnRenamed("transaction_id", "id"),
        "id", "left_anti")
    assert scored.count() == unlabeled.count()
    assert scored.where((F.col("fraud_probability") < 0) | (F.col("fraud_probability") > 1)).count() == 0


def test_folds_oversampled_on_their_own_are_scored_on_real_rows(spark):
    rows = spark.range(600).select(
        F.col("id").alias("transaction_id"), (F.col("id") % 10 == 0).cast("int").alias("fraud_label"),
        F.array((F.col("id") % 10).cast("double"), (F.col("id") % 10 * 3).cast("double")).alias("features"))
    found = training.cross_validate(
        rows, None, folds=3, forest=training.ForestConfig(trees=3, max_depth=3),
        boosting=training.BoostingConfig(rounds=3, max_depth=2), resample_in_fold=True, features_for_smote=["a", "b"]).collect()
    assert sorted((r.model, r.fold) for r in found) == [(m, f) for m in ("boosted_trees", "random_forest") for f in range(3)]
    assert all(r.accuracy > 0.95 and r.recall > 0.95 for r in found), found
