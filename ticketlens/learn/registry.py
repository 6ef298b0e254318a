"""A registry of published models.

Publishing copies each model whole into a folder of its own and then lists all
models of the publication in one file.  Versions are never overwritten, so
scores can be reproduced later, and a publication that was interrupted is
never listed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.session import path_exists

SCHEMA = ("task string, model string, model_version string, path string, trained_on string, test_precision double, "
          "test_recall double, test_f1 double, published_at timestamp")


@dataclass(frozen=True)
class Candidate:
    """A trained model that is to be published for its task; ``trained_on`` identifies the table it learned from."""

    task: str
    model: str
    path: str
    trained_on: str
    test_precision: float
    test_recall: float
    test_f1: float


class ModelRegistry:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def publish(self, candidates: Iterable[Candidate]) -> DataFrame:
        """Publish one model for each task and return their entries, each with a new version."""
        publication, rows = uuid.uuid4().hex, []
        for c in candidates:
            version = f"{c.task}-{publication[:16]}"
            path = f"{self.root}/models/{version}"
            PipelineModel.load(c.path).save(path)
            rows.append((c.task, c.model, version, path, c.trained_on, c.test_precision, c.test_recall, c.test_f1, None))
        listed = f"{self.root}/publications/{publication}"
        self.spark.createDataFrame(rows, SCHEMA).withColumn("published_at", F.current_timestamp()).coalesce(1).write.parquet(listed)
        return self.spark.read.schema(SCHEMA).parquet(listed)

    def entries(self) -> DataFrame:
        """Every version ever published."""
        if not path_exists(self.spark, f"{self.root}/publications"):
            return self.spark.createDataFrame([], SCHEMA)
        return self.spark.read.schema(SCHEMA).parquet(f"{self.root}/publications/*")

    def load(self, version: str) -> PipelineModel:
        row = self.entries().where(F.col("model_version") == version).first()
        if row is None:
            raise FileNotFoundError(f"no published model {version} in {self.root}")
        return PipelineModel.load(row.path)

    def latest(self, trained_on: str, tasks: Iterable[str]) -> dict[str, str]:
        """For each task the version published last among those trained on this table; an error if one has none."""
        newest = self.entries().where(F.col("trained_on") == trained_on).groupBy("task").agg(
            F.max_by("model_version", F.struct("published_at", "model_version")).alias("version"))
        found = {r.task: r.version for r in newest.collect()}
        missing = [t for t in tasks if t not in found]
        if missing:
            raise FileNotFoundError(f"no published models for {', '.join(missing)} in {self.root}: publish them first")
        return {t: found[t] for t in tasks}
