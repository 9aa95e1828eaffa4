"""Exactly-once, resumable loading of delivered files in steps.

Each step handles a set of files and writes, under one new step folder, the
accepted lines, the quarantined bad lines, a ledger row per handled file
(loaded or rejected) and the latest day per customer of the accepted lines.
The step's ``_COMMITTED`` marker is created last; readers only see committed
steps, so a step stopped part-way is invisible and its files are handled
again on restart. A file already in a committed ledger is never handled
again, which also drops its later deliveries.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clvforge.functions import invoice_day
from clvforge.sources.feed import accepted_lines, bad_lines, file_outcomes, first_deliveries, classify_lines, loaded_schema
from clvforge.sources.tables import hadoop_fs, list_dirs, path_exists, written

COMMIT_MARKER = "_COMMITTED"
# Stored files in which a step waits to be loaded, at most.
STEP_FILES = 16
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("first_received_at", T.TimestampType()),
        T.StructField("data_lines", T.LongType()),
        T.StructField("bad_lines", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)
SNAPSHOT_SCHEMA = T.StructType(LEDGER_SCHEMA.fields + [T.StructField("step", T.StringType())])
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
LATEST_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.StringType()), T.StructField("latest_order", T.DateType())]
)


class FeedLedger:
    def __init__(self, spark: SparkSession, root: str, fields: list[tuple[str, str]]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fields = fields

    # -- reading committed steps ------------------------------------------------

    def committed_steps(self) -> list[str]:
        base = f"{self.root}/steps"
        return [s for s in list_dirs(self.spark, base) if path_exists(self.spark, f"{base}/{s}/{COMMIT_MARKER}")]

    def is_committed(self, step_id: str) -> bool:
        return any(s.split("--")[0] == step_id for s in self.committed_steps())

    def _read(self, part: str, schema: T.StructType) -> DataFrame:
        paths = [f"{self.root}/steps/{s}/{part}" for s in self.committed_steps()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _snapshots(self) -> list[str]:
        base = f"{self.root}/ledger_snapshots"
        return [d for d in list_dirs(self.spark, base) if path_exists(self.spark, f"{base}/{d}/{COMMIT_MARKER}")]

    def ledger(self) -> DataFrame:
        """One row per handled file: the newest ledger snapshot plus steps committed after it."""
        snaps = self._snapshots()
        steps = self.committed_steps()
        if not snaps:
            return self._read("ledger", LEDGER_SCHEMA)
        snap = self.spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{self.root}/ledger_snapshots/{snaps[-1]}")
        # Step names are few (one per step, not per file), so the covered set is small.
        covered = {r["step"] for r in snap.select("step").distinct().collect()}
        rest = [s for s in steps if s not in covered]
        parts = [snap.filter(F.col("file_name").isNotNull()).drop("step")]
        if rest:
            parts.append(self.spark.read.schema(LEDGER_SCHEMA).parquet(*[f"{self.root}/steps/{s}/ledger" for s in rest]))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def compact(self) -> None:
        """Fold the ledger rows of all committed steps into one new snapshot."""
        steps = self.committed_steps()
        if not steps:
            return
        rows = self.spark.read.schema(LEDGER_SCHEMA).parquet(
            *[f"{self.root}/steps/{s}/ledger" for s in steps]
        ).withColumn("step", F.regexp_extract(F.input_file_name(), r"/steps/([^/]+)/ledger", 1))
        empty = [s for s in steps if s not in {r["step"] for r in rows.select("step").distinct().collect()}]
        if empty:
            # Steps that handled no file get a placeholder row, so they count as covered.
            rows = rows.unionByName(
                self.spark.createDataFrame([(None, None, None, None, None, s) for s in empty], SNAPSHOT_SCHEMA)
            )
        folder = f"{self.root}/ledger_snapshots/s{len(steps):012d}--{uuid.uuid4().hex[:8]}"
        rows.write.mode("errorifexists").parquet(folder)
        fs, p = hadoop_fs(self.spark, f"{folder}/{COMMIT_MARKER}")
        fs.create(p, False).close()

    def loaded_lines(self) -> DataFrame:
        return self._read("lines", loaded_schema(self.fields))

    def quarantine(self) -> DataFrame:
        return self._read("quarantine", QUARANTINE_SCHEMA)

    def latest_orders(self) -> DataFrame:
        """Latest day per customer over all committed steps (max is order-free, so late files never move it back)."""
        return self._read("latest", LATEST_SCHEMA).groupBy("customer_id").agg(F.max("latest_order").alias("latest_order"))

    def order_days(self, step_id: str) -> DataFrame:
        """Order days of one committed step (customer_id, day since 1970, received_at), returns included."""
        step = next(s for s in self.committed_steps() if s.split("--")[0] == step_id)
        lines = self.spark.read.schema(loaded_schema(self.fields)).parquet(f"{self.root}/steps/{step}/lines")
        files = self.spark.read.schema(LEDGER_SCHEMA).parquet(f"{self.root}/steps/{step}/ledger")
        days = lines.join(files, "file_name").select(
            F.col("CustomerID").alias("customer_id"),
            F.unix_date(invoice_day("InvoiceDate")).alias("day"),
            F.col("first_received_at").alias("received_at"),
        )
        return days.filter("customer_id IS NOT NULL AND day IS NOT NULL").groupBy("customer_id", "day").agg(F.max("received_at").alias("received_at"))

    # -- one step ----------------------------------------------------------------

    def run_step(self, step_id: str, feed_rows: DataFrame) -> bool:
        """Handle the not-yet-handled files among ``feed_rows``; False if the step was already committed."""
        if self.is_committed(step_id):
            return False
        handled = self.ledger().select("file_name")
        fresh = first_deliveries(feed_rows.join(handled, "file_name", "left_anti"))
        folder = f"{self.root}/steps/{step_id}--{uuid.uuid4().hex[:8]}"
        classified = written(classify_lines(fresh, self.fields), f"{folder}/classified")
        per_file = fresh.groupBy("file_name").agg(F.min("received_at").alias("first_received_at"))
        outcomes = file_outcomes(classified)
        ledger_rows = per_file.join(outcomes, "file_name", "left").select(
            "file_name",
            "first_received_at",
            F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
            F.coalesce("bad_lines", F.lit(0)).cast("long").alias("bad_lines"),
            F.when(F.coalesce("accepted", F.lit(True)), "loaded").otherwise("rejected").alias("status"),
        )
        lines = accepted_lines(classified, self.fields)
        latest = (
            lines.filter(F.col("CustomerID").isNotNull())
            .groupBy(F.col("CustomerID").alias("customer_id"), F.col("InvoiceDate"))
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumn("day", invoice_day("InvoiceDate"))
            .groupBy("customer_id")
            .agg(F.max("day").alias("latest_order"))
        )
        lines.write.mode("errorifexists").parquet(f"{folder}/lines")
        bad_lines(classified).write.mode("errorifexists").parquet(f"{folder}/quarantine")
        latest.write.mode("errorifexists").parquet(f"{folder}/latest")
        ledger_rows.write.mode("errorifexists").parquet(f"{folder}/ledger")
        fs, p = hadoop_fs(self.spark, f"{folder}/{COMMIT_MARKER}")
        fs.create(p, False).close()
        return True


def _in_steps(feed: DataFrame, handled: DataFrame, files_per_step: int, full_steps: int | None) -> DataFrame:
    """Rows of the files not yet handled, with the ``step`` that loads them: files in order of first arrival, ties by name."""
    files = feed.groupBy("file_name").agg(F.min("received_at").alias("first")).join(handled, "file_name", "left_anti")
    files = files.withColumn("arrived", F.to_date("first"))
    # A file's place is the number of files of earlier days plus its place within its own day.
    before = F.sum("files").over(Window.orderBy("arrived")) - F.col("files")
    size = F.lit(files_per_step).cast("long")
    if full_steps is not None:
        size = F.greatest(size, F.ceil(F.sum("files").over(Window.partitionBy()) / full_steps))
    days = files.groupBy("arrived").agg(F.count(F.lit(1)).alias("files")).select("arrived", before.alias("before"), size.alias("size"))
    place = F.row_number().over(Window.partitionBy("arrived").orderBy("first", "file_name")) - 1
    steps = files.withColumn("place", place).join(days, "arrived")
    return feed.join(steps.select("file_name", F.expr("(before + place) div size").alias("step")), "file_name")


def resume_ingest(
    feed: DataFrame,
    ledger: FeedLedger,
    files_per_step: int = 256,
    max_steps: int | None = None,
    compact_every: int = 50,
    full_steps: int | None = None,
) -> DataFrame:
    """Load files in order of first arrival (ties by name), a bounded step at a time.

    With ``full_steps``, more files than fit into so many steps make the steps
    larger instead of more, since every step costs some seconds whatever its size.

    The feed is read once and stored by step, so each step reads only its own
    files. Safe to stop anywhere and call again: committed steps are skipped, an
    interrupted step is redone. Returns the loaded lines of all committed steps.
    """
    pending = _in_steps(feed, ledger.ledger().select("file_name"), files_per_step, full_steps)
    if max_steps is not None:
        pending = pending.filter(F.col("step") < max_steps)
    folder = f"{ledger.root}/pending/{uuid.uuid4().hex}"
    # Several files a step, so that many tasks can write and read it.
    pending.repartition("step", F.pmod(F.xxhash64("file_name"), F.lit(STEP_FILES))).write.partitionBy("step").parquet(folder)
    steps = [name for name in list_dirs(ledger.spark, folder) if name.startswith("step=")]
    for name in sorted(steps, key=lambda name: int(name.split("=")[1])):
        seq = len(ledger.committed_steps())
        ledger.run_step(f"s{seq:012d}", ledger.spark.read.schema(feed.schema).parquet(f"{folder}/{name}"))
        if compact_every and (seq + 1) % compact_every == 0:
            ledger.compact()
    return ledger.loaded_lines()
