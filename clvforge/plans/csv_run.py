"""From a CSV export of invoice lines to a CSV of predicted lifetime values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clvforge.config import DEFAULT_CONFIG, ClvConfig
from clvforge.modeling import regression as reg
from clvforge.modeling.store import ModelStore
from clvforge.plans.model_jobs import CHOSEN_MODEL, REPORT_TABLE, score_customers
from clvforge.plans.pipeline import refresh_clean_and_features
from clvforge.sources.csv_io import load_csv, load_scoring_input
from clvforge.sources.tables import TableStore

SOURCE_TABLE = "data_source"


def csv_to_predictions(
    spark: SparkSession, lines_csv: str, customers_csv: str, output: str, cfg: ClvConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Load, clean, featurize, train and score; everything is left under ``output``.

    ``lines_csv`` has no header, ``customers_csv`` has one. The folder gets the
    loaded, cleaned and feature tables and the models' holdout errors
    (``tables``), the chosen model (``models``) and the predictions as CSV with
    a header (``predictions``), which are returned as read back: one row per
    customer row, with a NULL prediction where a predictor is missing. A line
    that does not fit the declared schema fails the load, before any table
    changes. Run again, every table gets a new version in place of the old one.
    """
    output = output.rstrip("/")
    store = TableStore(spark, f"{output}/tables")
    lines = store.write(SOURCE_TABLE, load_csv(spark, lines_csv, line_breaks=True))
    _, feats = refresh_clean_and_features(lines, store, cfg)
    frame = reg.training_frame(feats)
    result = reg.train_and_choose(frame)
    model = result.models[result.chosen]
    ModelStore(spark, f"{output}/models").save(CHOSEN_MODEL, model, reg.frame_fingerprint(frame))
    store.write(REPORT_TABLE, result.report)
    return score_customers(spark, load_scoring_input(spark, customers_csv, line_breaks=True), f"{output}/predictions", model)
