"""Saved models, one committed version per save."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from clvforge.sources.tables import hadoop_fs, list_dirs, new_version_name, path_exists, shared_dir

COMMIT_MARKER = "_COMMITTED"
TAG_PREFIX = "_TAG_"


class ModelStore:
    """Fitted pipelines under ``<root>/<name>/<version>``; a version counts once its marker exists."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_session(cls, spark: SparkSession, name: str = "clv_models") -> "ModelStore":
        return cls(spark, f"{shared_dir(spark)}/{name}")

    def save(self, name: str, model: PipelineModel, tag: str | None = None) -> str:
        """Save a new version; ``tag`` (e.g. a training-data fingerprint) is kept beside it."""
        path = f"{self.root}/{name}/{new_version_name()}"
        model.write().save(path)
        if tag:
            fs, p = hadoop_fs(self.spark, f"{path}/{TAG_PREFIX}{tag}")
            fs.create(p, False).close()
        fs, p = hadoop_fs(self.spark, f"{path}/{COMMIT_MARKER}")
        fs.create(p, False).close()
        return path

    def latest_tag(self, name: str) -> str | None:
        try:
            path = self.latest_path(name)
        except FileNotFoundError:
            return None
        fs, p = hadoop_fs(self.spark, path)
        for status in fs.listStatus(p):
            file_name = str(status.getPath().getName())
            if file_name.startswith(TAG_PREFIX):
                return file_name[len(TAG_PREFIX):]
        return None

    def latest_path(self, name: str) -> str:
        base = f"{self.root}/{name}"
        versions = [v for v in list_dirs(self.spark, base) if path_exists(self.spark, f"{base}/{v}/{COMMIT_MARKER}")]
        if not versions:
            raise FileNotFoundError(f"no saved model {name!r} under {self.root}")
        return f"{base}/{versions[-1]}"

    def load(self, name: str) -> PipelineModel:
        return PipelineModel.load(self.latest_path(name))
