"""Saved models with what they need for scoring, and which of them is in use."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.session import is_complete


class ModelRegistry:
    """Model versions below one folder, each with its dictionaries.

    A version is never changed once it is written. Which one is in use is a table with a row per
    switch, of which the last counts; a switch appends one file, which readers see whole or not at
    all. So a training that fails midway leaves the model in use as it was.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    def save(self, model, dictionary: DataFrame) -> str:
        """Write a fitted classifier and its value dictionaries as a new version; returns its name."""
        version = uuid.uuid4().hex
        PipelineModel([model]).save(f"{self.root}/versions/{version}/model")
        dictionary.write.parquet(f"{self.root}/versions/{version}/dictionary")
        return version

    def load(self, version: str) -> tuple[PipelineModel, DataFrame]:
        """The classifier and the dictionaries of a version."""
        folder = f"{self.root}/versions/{version}"
        return PipelineModel.load(f"{folder}/model"), self.spark.read.parquet(f"{folder}/dictionary")

    def use(self, version: str) -> None:
        """Put a complete version into use."""
        if not is_complete(self.spark, f"{self.root}/versions/{version}/dictionary"):
            raise ValueError(f"model version {version} is not complete")
        row = self.spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("since"))
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/in_use")

    def in_use(self) -> str | None:
        """The version in use, if any."""
        path = f"{self.root}/in_use"
        if not is_complete(self.spark, path):
            return None
        return self.spark.read.parquet(path).agg(F.max_by("version", "since")).first()[0]
