"""One run from delivered files to written predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvforge.modeling import regression as reg
from clvforge.plans.feed_jobs import feed_and_fields, ingest_feed
from clvforge.plans.model_jobs import chosen_model, score_customers
from clvforge.plans.pipeline import refresh_clean_and_features
from clvforge.schemas import INVOICE_LINE_COLUMNS
from clvforge.sources.tables import TableStore, read_table


def run_end_to_end(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Ingest accepted files, clean and featurize all lines, train and choose, score.

    Every stored table (loaded lines, cleaned days, features, model report)
    is a full replacement, so reruns never duplicate rows.
    """
    store = store or TableStore.for_session(spark)
    feed, fields = feed_and_fields(spark, tables_dir)
    loaded = ingest_feed(spark, feed, fields, store)
    lines = read_table(spark, tables_dir, "invoice_lines").select(*INVOICE_LINE_COLUMNS).unionByName(
        loaded.select(*[F.col(c) for c in INVOICE_LINE_COLUMNS])
    )
    _, feats = refresh_clean_and_features(lines, store)
    model = chosen_model(spark, reg.training_frame(feats))
    return score_customers(spark, read_table(spark, tables_dir, "scoring_input"), f"{store.root}/predictions", model)


def clv_end_to_end_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered files to written predictions in one run."""
    return run_end_to_end(spark, tables_dir)
