"""An idempotent sink for streaming aggregates in update mode.

Each micro-batch's updated groups are written under a folder named by the
batch id, with a ``_COMMITTED`` marker last. A replayed batch finds its
marker and writes nothing. The current value of a group is its row from the
highest committed batch; the streaming state holds exact (unrounded) sums, so
each emitted row is the group's exact total so far.

``snapshot`` folds everything up to the newest batch into one committed
snapshot; ``current`` then reads that snapshot plus only the batches after
it, so reading stays proportional to the state, not to the stream's history.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvforge.sources.tables import hadoop_fs, list_dirs, path_exists

COMMIT_MARKER = "_COMMITTED"
SNAPSHOTS = "_snapshots"


def _batch_of(folder: str) -> int:
    return int(folder.split("--")[0][1:])


class ChangeLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _committed(self, base: str) -> list[str]:
        return [
            d
            for d in list_dirs(self.spark, base)
            if d.startswith(("b", "s")) and path_exists(self.spark, f"{base}/{d}/{COMMIT_MARKER}")
        ]

    def _commit(self, df: DataFrame, folder: str) -> None:
        df.write.mode("errorifexists").parquet(folder)
        fs, p = hadoop_fs(self.spark, f"{folder}/{COMMIT_MARKER}")
        fs.create(p, False).close()

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        tag = f"b{batch_id:012d}"
        if any(d.split("--")[0] == tag for d in self._committed(self.root)):
            return
        self._commit(batch.withColumn("_batch_id", F.lit(batch_id).cast("long")), f"{self.root}/{tag}--{uuid.uuid4().hex[:8]}")

    def _sources(self) -> list[str]:
        snaps = self._committed(f"{self.root}/{SNAPSHOTS}")
        upto = -1
        paths = []
        if snaps:
            latest = max(snaps, key=_batch_of)
            upto = _batch_of(latest)
            paths.append(f"{self.root}/{SNAPSHOTS}/{latest}")
        paths += [f"{self.root}/{d}" for d in self._committed(self.root) if _batch_of(d) > upto]
        return paths

    def _latest(self, keys: list[str], values: list[str], schema) -> DataFrame:
        paths = self._sources()
        if not paths:
            return self.spark.createDataFrame([], schema).withColumn("_batch_id", F.lit(None).cast("long"))
        changes = self.spark.read.parquet(*paths)
        latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values, "_batch_id"), "_batch_id").alias("_v"))
        return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values], F.col("_v._batch_id").alias("_batch_id"))

    def current(self, keys: list[str], values: list[str], schema) -> DataFrame:
        """The latest committed row of every key."""
        return self._latest(keys, values, schema).drop("_batch_id")

    def snapshot(self, keys: list[str], values: list[str], schema) -> None:
        """Fold the latest snapshot and all later batches into a new committed snapshot."""
        batches = [_batch_of(d) for d in self._committed(self.root)]
        if not batches:
            return
        top = max(batches)
        state = self._latest(keys, values, schema).filter(F.col("_batch_id") <= top)
        self._commit(state, f"{self.root}/{SNAPSHOTS}/s{top:012d}--{uuid.uuid4().hex[:8]}")
