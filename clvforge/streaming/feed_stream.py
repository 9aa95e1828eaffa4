"""Continuous ingest of delivered files with Structured Streaming.

Files land in a folder (one Parquet file per delivery, in arrival order);
each micro-batch is handed to ``FeedLedger.run_step`` under the step id of
its batch. A replayed batch after a restart finds its step committed and does
nothing; an interrupted one is redone. Together with the query checkpoint
this gives exactly-once results across restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from clvforge.schemas import INVOICE_FEED
from clvforge.sources.feed_ledger import FeedLedger
from clvforge.streaming.customer_days import ANY_AGE


def run_feed_stream(
    spark: SparkSession,
    source_dir: str,
    ledger: FeedLedger,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    compact_every: int = 50,
    after_step: Callable[[str], None] | None = None,
    full_batches: int | None = None,
):
    """Start the ingest stream; with ``available_now`` it drains the folder and stops.

    Every ``compact_every`` batches the ledger is folded into a snapshot, so
    checking for already-handled files stays cheap on a long-running stream.
    ``after_step`` gets the id of every handled step, again if its batch is replayed.
    With ``full_batches``, a folder of more files than fit into so many batches makes
    the batches larger instead of more, since every batch costs some seconds whatever its size.
    """
    if full_batches is not None:
        files = len(spark.read.schema(INVOICE_FEED).parquet(source_dir).inputFiles())
        max_files_per_trigger = max(max_files_per_trigger, -(-files // full_batches))
    stream = (
        spark.readStream.schema(INVOICE_FEED)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", ANY_AGE)
        .parquet(source_dir)
    )

    def handle(batch, batch_id: int) -> None:
        batch = batch.persist()
        try:
            ledger.run_step(f"b{batch_id:012d}", batch)
        finally:
            batch.unpersist()
        if after_step is not None:
            after_step(f"b{batch_id:012d}")
        if compact_every and (batch_id + 1) % compact_every == 0:
            ledger.compact()

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
