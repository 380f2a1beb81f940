"""Model registry and refresh with small ensembles; training runs that outlive a session."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from cardwatch.jobs import modeling
from cardwatch.plans import training
from cardwatch.registry import ModelRegistry
from cardwatch.session import stable_path
from tests.conftest import data_dir

SMALL = {"forest": training.ForestConfig(trees=5, max_depth=4), "boosting": training.BoostingConfig(rounds=3, max_depth=2)}


def test_an_unfinished_version_is_not_put_into_use(spark):
    registry = ModelRegistry(spark, stable_path(spark, "registry", "made-up"))
    assert registry.in_use() is None
    with pytest.raises(ValueError, match="not complete"):
        registry.use("half-written")
    assert registry.in_use() is None


def test_changed_tables_start_a_new_run(spark):
    folder = tempfile.mkdtemp(prefix="run-tables-", dir="/tmp")
    for name in ("card_txns", "fraud_labels", "cardholders", "cards", "mcc_codes"):
        shutil.copyfile(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), f"{folder}/{name}.parquet")
    first = modeling.TrainingRun(spark, folder).root
    assert modeling.TrainingRun(spark.newSession(), folder).root == first
    spark.read.parquet(f"{folder}/fraud_labels.parquet").limit(100).toPandas().to_parquet(f"{folder}/fraud_labels.parquet")
    assert modeling.TrainingRun(spark, folder).root != first
