"""Input tables and the versioned store for derived tables.

Derived tables are replaced, never appended to. Each write goes to a fresh
version folder under ``<root>/<table>/``; Spark's commit protocol writes the
``_SUCCESS`` marker last, and readers take the newest version that has one.
A run stopped part-way leaves an uncommitted folder that no reader uses, so a
stopped or repeated run never exposes partial, mixed or duplicated rows.
Earlier versions are left in place for audit; retention is an operations
decision, not this library's.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SUCCESS_MARKER = "_SUCCESS"
# Lists where each part of a version's tables is stored.
PARTS_FILE = "_parts.json"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table stored as Parquet at ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and derived tables (``spark.checkpoint.dir``)."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point RDD checkpoints at the shared folder (``DataFrame.checkpoint`` needs it)."""
    root = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def new_version_name() -> str:
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = hadoop_fs(spark, path)
    out = fs.create(p, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None if there is none."""
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return text


def written(df: DataFrame, path: str) -> DataFrame:
    """The rows of ``df`` after they are written to a new folder, so that later steps don't compute them again."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class GroupWrite:
    """Tables written under one version folder, which counts only once ``commit`` has marked it.

    A table may be kept in parts. A version then holds only the parts that it
    replaces, and its list of parts points at earlier versions for all others.
    """

    def __init__(self, spark: SparkSession, path: str, tables: dict | None = None):
        self.spark = spark
        self.path = path
        self.tables = {name: dict(t, parts=dict(t["parts"])) for name, t in (tables or {}).items()}

    def write(self, name: str, df: DataFrame, parts: list[str] | None = None) -> DataFrame:
        """Write one table of ``<group>/<name>`` and return its rows, which others cannot see yet.

        With ``parts``, ``df`` has a text column ``part`` and replaces just these
        parts of the table; only the rows written now are returned.
        """
        member = name.rpartition("/")[2]
        path = f"{self.path}/{member}"
        if parts is None:
            df.write.mode("errorifexists").parquet(path)
            return self.spark.read.parquet(path)
        df.write.mode("errorifexists").partitionBy("part").parquet(path)
        schema = df.drop("part").schema
        table = self.tables.setdefault(member, {"parts": {}})
        table["schema"] = schema.jsonValue()
        written = {d.removeprefix("part="): f"{path}/{d}" for d in list_dirs(self.spark, path) if d.startswith("part=")}
        for part in parts:
            table["parts"].pop(part, None)  # a part without rows has no folder
        table["parts"].update(written)
        return read_parts(self.spark, table, list(written))

    def read(self, name: str) -> DataFrame:
        """A table in parts as it will be once this version is committed."""
        return read_parts(self.spark, self.tables[name.rpartition("/")[2]])

    def commit(self) -> None:
        if self.tables:
            write_text(self.spark, f"{self.path}/{PARTS_FILE}", json.dumps(self.tables))
        fs, marker = hadoop_fs(self.spark, f"{self.path}/{SUCCESS_MARKER}")
        fs.create(marker, False).close()


def read_parts(spark: SparkSession, table: dict, parts: list[str] | None = None) -> DataFrame:
    """The rows of some or all parts of a table in a version's list of parts."""
    schema = T.StructType.fromJson(table["schema"])
    paths = [path for part, path in sorted(table["parts"].items()) if parts is None or part in set(parts)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


class TableStore:
    """Named derived tables under one root folder, replaced atomically on each write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_session(cls, spark: SparkSession, name: str = "clv_store") -> "TableStore":
        return cls(spark, f"{shared_dir(spark)}/{name}")

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def committed_versions(self, name: str) -> list[str]:
        base = self.table_dir(name)
        return [
            v
            for v in list_dirs(self.spark, base)
            if v.startswith("v") and path_exists(self.spark, f"{base}/{v}/{SUCCESS_MARKER}")
        ]

    def exists(self, name: str) -> bool:
        return bool(self.committed_versions(name))

    def latest_path(self, name: str) -> str:
        versions = self.committed_versions(name)
        if not versions:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return f"{self.table_dir(name)}/{versions[-1]}"

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the new version of ``name`` and return the stored table."""
        path = f"{self.table_dir(name)}/{new_version_name()}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        # This writer's own rows, even if another one has written since.
        return self.spark.read.parquet(path)

    def start_group(self, group: str, keep_parts: bool = False) -> "GroupWrite":
        """Begin a new version of several tables that readers switch to together.

        With ``keep_parts`` it starts with all parts of the newest version.
        """
        tables = self.parted_tables(group) if keep_parts and self.exists(group) else None
        return GroupWrite(self.spark, f"{self.table_dir(group)}/{new_version_name()}", tables)

    def parted_tables(self, group: str) -> dict:
        """The tables of a group's newest version that are kept in parts, with where each part is stored."""
        return json.loads(read_text(self.spark, f"{self.latest_path(group)}/{PARTS_FILE}") or "{}")

    def read(self, name: str, parts: list[str] | None = None) -> DataFrame:
        """The newest committed rows of a table, or of ``<group>/<table>``, or of some of its parts."""
        group, _, member = name.partition("/")
        path = self.latest_path(group)
        if member and (table := self.parted_tables(group).get(member)):
            return read_parts(self.spark, table, parts)
        return self.spark.read.parquet(f"{path}/{member}" if member else path)

    def create_empty(self, name: str, schema: T.StructType) -> DataFrame:
        return self.write(name, self.spark.createDataFrame([], schema))
