"""Splits, folds and oversampling: exact counts, determinism and a brute-force neighbour check."""

from __future__ import annotations

import math
import random

import pytest
from cardwatch.operators import sampling


def _labeled(spark, negatives, positives):
    rows = [(i, 0) for i in range(negatives)] + [(negatives + i, 1) for i in range(positives)]
    return spark.createDataFrame(rows, "transaction_id long, fraud_label int")


def test_split_quotas_exact(spark):
    df = _labeled(spark, 90, 10)
    split = sampling.stratified_split(df)
    got = {(r.fraud_label, r.is_test): r["count"] for r in split.groupBy("fraud_label", "is_test").count().collect()}
    assert got[(0, True)] == 18 and got[(1, True)] == 2
    assert split.count() == 100


def test_split_largest_remainder(spark):
    df = _labeled(spark, 7, 3)  # test size ceil(2.0) = 2; shares 1.4 and 0.6
    counts = {r.fraud_label: r.quota for r in sampling.holdout_quotas(df, "fraud_label", 0.2).collect()}
    assert counts == {0: 1, 1: 1}


def test_split_independent_of_partitioning(spark):
    df = _labeled(spark, 300, 40)
    a = {r.transaction_id for r in sampling.stratified_split(df.repartition(7)).where("is_test").collect()}
    b = {r.transaction_id for r in sampling.stratified_split(df.coalesce(1)).where("is_test").collect()}
    assert a == b


def test_folds_balanced_within_class(spark):
    df = _labeled(spark, 103, 12)
    folds = sampling.stratified_folds(df)
    sizes = {}
    for r in folds.groupBy("fraud_label", "fold").count().collect():
        sizes.setdefault(r.fraud_label, []).append(r["count"])
    assert all(max(v) - min(v) <= 1 and len(v) == 5 for v in sizes.values())
    assert folds.select("transaction_id").distinct().count() == 115


def test_positive_class_weight(spark):
    row = sampling.positive_class_weight(_labeled(spark, 8, 2)).collect()[0]
    assert (row.negatives, row.positives, row.weight) == (8, 2, 4.0)


def _points(spark, n, seed):
    rng = random.Random(seed)
    rows = [(i, [rng.gauss(0, 1) * 100, rng.random(), float(rng.randint(0, 3))]) for i in range(n)]
    return spark.createDataFrame(rows, "id long, features array<double>"), rows


def _brute_force(rows, k):
    out = {}
    for i, a in rows:
        dists = sorted((sum((x - y) ** 2 for x, y in zip(a, b)), j) for j, b in rows if j != i)
        out[i] = [j for _, j in dists[:k]]
    return out


def test_exact_neighbours_match_brute_force(spark):
    df, rows = _points(spark, 300, 7)
    got = {r.id: [n.nid for n in r.neighbours] for r in sampling.nearest_neighbours(df, k=5, per_bucket=8).collect()}
    assert got == _brute_force(rows, 5)


def test_neighbours_among_ties_and_outliers(spark):
    rng = random.Random(5)
    spot = lambda i: [5.0 if i % 20 else float(i), float(rng.randrange(4)), 0.0, 1e6 * (i % 97 == 0), rng.choice([0.0, rng.random()])]
    rows = [(i, spot(i)) for i in rng.sample(range(5000), 900)]
    df = spark.createDataFrame(rows, "id long, features array<double>")
    got = {r.id: [n.nid for n in r.neighbours] for r in sampling.nearest_neighbours(df, k=5, per_bucket=10).collect()}
    assert got == _brute_force(rows, 5)


def test_approximate_neighbours_recall(spark):
    df, rows = _points(spark, 300, 11)
    truth = _brute_force(rows, 5)
    got = {r.id: [n.nid for n in r.neighbours]
           for r in sampling.nearest_neighbours(df, k=5, per_bucket=8, exact=False).collect()}
    hits = sum(len(set(got[i]) & set(truth[i])) for i in truth)
    assert hits / (5 * len(truth)) >= 0.9


def test_smote_balances_and_interpolates(spark):
    rows = [(i, 0, float(i), float(i % 3)) for i in range(20)] + [(100 + i, 1, 50.0 + i, 1.0) for i in range(6)]
    df = spark.createDataFrame(rows, "transaction_id long, fraud_label int, a double, b double")
    out = sampling.smote(df, ["a", "b"])
    counts = {r.fraud_label: r["count"] for r in out.groupBy("fraud_label").count().collect()}
    assert counts == {0: 20, 1: 20}
    synth = out.where("is_synthetic").collect()
    assert len(synth) == 14 and len({r.transaction_id for r in synth}) == 14
    assert all(r.transaction_id < 0 for r in synth)
    assert all(r.features[1] == 1.0 and 50.0 <= r.features[0] <= 55.0 for r in synth)


def test_new_rows_lie_between_a_row_and_one_of_its_five_nearest(spark):
    rng = random.Random(12)
    minority = [(500 + i, [rng.uniform(0, 100), rng.uniform(0, 30), rng.uniform(0, 10)]) for i in range(40)]
    rows = [(i, 0, 0.0, 0.0, 0.0) for i in range(300)] + [(i, 1, *x) for i, x in minority]
    df = spark.createDataFrame(rows, "transaction_id long, fraud_label int, a double, b double, c double")
    near, points = _brute_force(minority, 5), dict(minority)
    synth = [r.features for r in sampling.smote(df, ["a", "b", "c"], per_bucket=6).where("is_synthetic").collect()]
    assert len(synth) == 260

    def between(new, x, z) -> bool:
        u = (new[0] - x[0]) / (z[0] - x[0])
        return 0 <= u < 1 and all(math.isclose(n, p + u * (q - p), abs_tol=1e-9) for n, p, q in zip(new, x, z))

    assert all(any(between(new, points[i], points[j]) for i in near for j in near[i]) for new in synth)


def test_smote_needs_six_minority_rows(spark):
    rows = [(i, 0, float(i)) for i in range(20)] + [(100 + i, 1, float(i)) for i in range(5)]
    df = spark.createDataFrame(rows, "transaction_id long, fraud_label int, a double")
    with pytest.raises(ValueError):
        sampling.smote(df, ["a"])


def test_smote_rerun_is_identical(spark):
    rows = [(i, 0, float(i)) for i in range(40)] + [(100 + i, 1, float(i * 2)) for i in range(8)]
    df = spark.createDataFrame(rows, "transaction_id long, fraud_label int, a double")
    first = sorted((r.transaction_id, tuple(r.features)) for r in sampling.smote(df, ["a"]).collect())
    second = sorted((r.transaction_id, tuple(r.features)) for r in sampling.smote(df.repartition(5), ["a"]).collect())
    assert first == second
