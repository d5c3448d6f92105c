"""A store of model bundles with a pointer to the current one.

Bundles are written to folders of their own and never change.  The pointer is a
small table that only grows: a new row, which appears in one step, makes another
bundle the current one, so a reader always finds a complete bundle.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from loanrisk.operators.training import ModelBundle

_POINTER = "number long, folder string, version string"


class ModelStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _latest(self):
        try:
            pointers = self.spark.read.schema(_POINTER).parquet(f"{self.path}/current")
            return pointers.orderBy(F.desc("number"), F.desc("folder")).first()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def publish(self, bundle: ModelBundle) -> str:
        """Store a bundle and make it the current one; returns its folder."""
        folder = f"{self.path}/bundles/{uuid.uuid4().hex}"
        bundle.save(self.spark, folder)
        latest = self._latest()
        row = (latest.number + 1 if latest else 1, folder, bundle.version)
        self.spark.createDataFrame([row], _POINTER).coalesce(1).write.mode("append").parquet(f"{self.path}/current")
        return folder

    def current(self) -> ModelBundle | None:
        """The bundle published last; None from an empty store."""
        latest = self._latest()
        return ModelBundle.load(self.spark, latest.folder) if latest else None
