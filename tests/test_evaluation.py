"""Evaluation operators on small hand-computed scored tables."""

from __future__ import annotations

import pytest

from cardwatch.operators import evaluation as ev

# Six scored rows (label, score) with known curve points and areas.
SIX = [(1, 0.9), (0, 0.9), (1, 0.7), (0, 0.5), (1, 0.3), (0, 0.1)]


@pytest.fixture(scope="module")
def six(spark):
    rows = [("m", i, y, s, 1 if s > 0.5 else 0) for i, (y, s) in enumerate(SIX)]
    return spark.createDataFrame(rows, "model string, transaction_id long, label int, score double, prediction int")


def test_roc_curve_points(six):
    pts = sorted((r.fpr, r.tpr) for r in ev.roc_curve(six).collect())
    third = 1 / 3
    expected = sorted([(0, 0), (third, third), (third, 2 * third), (2 * third, 2 * third), (2 * third, 1), (1, 1)])
    assert len(pts) == len(expected)
    for (a, b), (c, d) in zip(pts, expected):
        assert a == pytest.approx(c) and b == pytest.approx(d)


def test_roc_auc_is_eleven_eighteenths(six):
    assert ev.roc_auc(six).collect()[0].roc_auc == pytest.approx(11 / 18)


def test_pr_curve_points(six):
    pts = sorted((r.recall, r.precision) for r in ev.pr_curve(six).collect())
    expected = sorted([(1 / 3, 1 / 2), (2 / 3, 2 / 3), (2 / 3, 1 / 2), (1, 3 / 5), (1, 1 / 2), (0, 1)])
    for (a, b), (c, d) in zip(pts, expected):
        assert a == pytest.approx(c) and b == pytest.approx(d)


def test_pr_auc_is_trapezoid_not_step_area(six):
    assert ev.pr_auc(six).collect()[0].pr_auc == pytest.approx(113 / 180)


def test_threshold_metrics(six):
    row = ev.class_one_metrics(six).collect()[0]
    assert row.accuracy == pytest.approx(2 / 3)
    assert row.precision == pytest.approx(2 / 3)
    assert row.recall == pytest.approx(2 / 3)
    assert row.f1 == pytest.approx(2 / 3)


def test_confusion_matrix_keeps_empty_cells(spark):
    rows = [("m", 1, 1, 0.9, 1), ("m", 2, 1, 0.8, 1)]
    scored = spark.createDataFrame(rows, "model string, transaction_id long, label int, score double, prediction int")
    cells = {(r.label, r.prediction): r.rows for r in ev.confusion_matrix(scored).collect()}
    assert cells == {(0, 0): 0, (0, 1): 0, (1, 0): 0, (1, 1): 2}


def test_classification_report_zero_divisors(spark):
    rows = [("m", 1, 1, 0.2, 0), ("m", 2, 0, 0.1, 0)]
    scored = spark.createDataFrame(rows, "model string, transaction_id long, label int, score double, prediction int")
    report = {r.class_name: r for r in ev.classification_report(scored).collect()}
    assert report["1"].precision == 0.0 and report["1"].recall == 0.0 and report["1"].f1 == 0.0
    assert report["0"].precision == pytest.approx(0.5) and report["0"].recall == 1.0
    assert report["accuracy"].f1 == pytest.approx(0.5) and report["accuracy"].precision is None
    assert report["weighted avg"].support == 2


def test_roc_auc_undefined_without_negatives(spark):
    rows = [("m", 1, 1, 0.2, 0), ("m", 2, 1, 0.1, 0)]
    scored = spark.createDataFrame(rows, "model string, transaction_id long, label int, score double, prediction int")
    assert ev.roc_auc(scored).collect()[0].roc_auc is None
    assert ev.approx_roc_auc(scored).collect()[0].roc_auc is None


def test_approx_roc_auc_close_to_exact(six):
    assert ev.approx_roc_auc(six).collect()[0].roc_auc == pytest.approx(11 / 18, rel=0.01)


def test_cv_summary_population_deviation(spark):
    folds = spark.createDataFrame([("m", 0, 0.9), ("m", 1, 1.0)], "model string, fold int, accuracy double")
    row = ev.cv_summary(folds).collect()[0]
    assert row.folds == 2 and row.mean_accuracy == pytest.approx(0.95) and row.std_accuracy == pytest.approx(0.05)


def test_rank_and_melt_importances(spark):
    wide = spark.createDataFrame([("a", 0.5, None), ("b", 0.5, 0.2), ("c", 0.1, 0.8)],
                                 "feature string, random_forest double, boosted_trees double")
    long = ev.melt_importances(wide, ["random_forest", "boosted_trees"])
    assert long.count() == 6
    assert long.where("feature = 'a' AND model = 'boosted_trees'").collect()[0].importance is None
    ranked = {(r.model, r.feature): r.rank for r in ev.rank_importances(long.fillna(0.0)).collect()}
    assert ranked[("random_forest", "a")] == 1 and ranked[("random_forest", "b")] == 2
    assert ranked[("boosted_trees", "c")] == 1
