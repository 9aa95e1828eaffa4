"""Cleaning and featurization back to back, with each stage stored as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clvforge.config import DEFAULT_CONFIG, ClvConfig
from clvforge.operators.cleaning import clean_orders
from clvforge.operators.features import customer_features
from clvforge.sources.tables import TableStore

CLEANED_TABLE = "data_cleaned"
FEATURES_TABLE = "features_n_target"
# Both tables of one full refresh, which readers switch to together.
REFRESHED = "full_refresh"


def invoice_features(lines: DataFrame, cfg: ClvConfig = DEFAULT_CONFIG) -> DataFrame:
    """Features and target straight from raw lines, as one plan.

    The cleaned days come out hash-partitioned by customer, so the feature
    aggregates run without another shuffle.
    """
    return customer_features(clean_orders(lines, cfg), cfg)


def refresh_clean_and_features(
    lines: DataFrame, store: TableStore, cfg: ClvConfig = DEFAULT_CONFIG
) -> tuple[DataFrame, DataFrame]:
    """Rebuild the cleaned table, then the feature table from the stored cleaned rows.

    Both are full replacements, committed together: readers never see the
    cleaned days of one run beside the features of another. The stored cleaned
    table also cuts the lineage between the two stages, so a lost executor
    during featurization never re-reads the raw lines.
    """
    group = store.start_group(REFRESHED)
    cleaned = group.write(CLEANED_TABLE, clean_orders(lines, cfg))
    feats = group.write(FEATURES_TABLE, customer_features(cleaned, cfg))
    group.commit()
    return cleaned, feats


def _invoice_features_sql() -> str:
    from clvforge.operators.cleaning import CLEAN_ORDERS_SQL
    from clvforge.operators.features import CUSTOMER_FEATURES_SQL

    return "WITH customer_days AS (" + CLEAN_ORDERS_SQL + ")\nSELECT * FROM (" + CUSTOMER_FEATURES_SQL + ") f"


# DuckDB statement for the feature table built from raw invoice lines.
INVOICE_FEATURES_SQL = _invoice_features_sql()
