"""Incremental refresh after new files are loaded.

State kept between refreshes is exact and mergeable: per customer and date
prefix, the unrounded amount sum, unit sum and line count. New lines are
rolled up the same way and added in; sums commute, so the order of merges
does not matter. Only customers that appear in the new lines are re-cleaned
and re-featurized; every other customer's rows are carried over unchanged.
Raw lines are never re-read.

All tables are kept in buckets of customers, by a hash of the id. A refresh
reads and rewrites only the buckets that hold a customer of the new lines; the
files of the others stay as they are. One marker commits the new buckets of all
tables together with the applied files (see ``TableStore.start_group``). A
refresh stopped at any point leaves the old version in place, and a file
already applied is skipped, so a rerun neither loses nor repeats it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvforge.config import DEFAULT_CONFIG, ClvConfig
from clvforge.operators.cleaning import (
    annotated_days,
    clean_from_annotated,
    prefix_rollup,
    with_order_date,
)
from clvforge.operators.features import customer_features
from clvforge.sources.tables import GroupWrite, TableStore

# Tables of one group are replaced together, with the list of files they hold.
DAILY = "daily_state/daily_orders_exact"
DAILY_FILES = "daily_state/applied_files"
ROLLUP = "clean_state/line_rollup"
CLEANED = "clean_state/data_cleaned"
FEATURES = "clean_state/features_n_target"
CLEAN_FILES = "clean_state/applied_files"

# A bucket gets about so many lines at the start, within these numbers of buckets.
BUCKET_LINES = 10_000_000
BUCKETS = (8, 4096)
# Tasks that share the writing of a large bucket.
BUCKET_TASKS = 8
# Lists of applied files are joined into one when there are so many.
FILE_LISTS = 50


def bucket_names(lines: DataFrame) -> list[str]:
    """Names of the buckets for the customers of ``lines``; each name ends in the number of buckets."""
    total = min(max(lines.count() // BUCKET_LINES, BUCKETS[0]), BUCKETS[1])
    return [f"{i}-of-{total}" for i in range(total)]


def _in_buckets(df: DataFrame, total: int) -> DataFrame:
    number = F.pmod(F.xxhash64("customer_id"), F.lit(total))
    df = df.withColumn("part", F.concat(number.cast("string"), F.lit(f"-of-{total}")))
    return df.repartition("part", F.pmod(F.hash("customer_id"), F.lit(BUCKET_TASKS)))


def _total_buckets(store: TableStore, name: str) -> int:
    """How many buckets a stored table was divided into; 1 if it is empty, as then any number will do."""
    group, _, member = name.partition("/")
    buckets = store.parted_tables(group)[member]["parts"]
    return int(next(iter(buckets)).rpartition("-")[2]) if buckets else 1


def _touched(incoming: DataFrame) -> list[str]:
    return [r["part"] for r in incoming.select("part").distinct().collect()]  # one row a bucket at most


def _sum_rollups(rollup: DataFrame) -> DataFrame:
    return rollup.groupBy("customer_id", "date_prefix").agg(
        F.sum("amount").alias("amount"), F.sum("qty").alias("qty"), F.sum("n_lines").alias("n_lines")
    )


def _write_files(store: TableStore, group: GroupWrite, name: str, files: DataFrame | None = None) -> None:
    """Add a list of applied files, or start with an empty one."""
    new = store.spark.createDataFrame([], "file_name string") if files is None else files
    member = name.rpartition("/")[2]
    replaced = [uuid.uuid4().hex]
    earlier = list(group.tables.get(member, {"parts": {}})["parts"])
    if len(earlier) >= FILE_LISTS:
        new, replaced = new.unionByName(store.read(name)), replaced + earlier
    group.write(name, new.withColumn("part", F.lit(replaced[0])), replaced)


# -- daily orders -------------------------------------------------------------------


def exact_daily(rollup: DataFrame, cfg: ClvConfig) -> DataFrame:
    """Per customer (NULL kept) and day: exact amount and unit sums."""
    return with_order_date(rollup, cfg).groupBy("customer_id", "order_date").agg(
        F.sum("amount").alias("amount"), F.sum("qty").alias("qty")
    )


def init_daily_orders(store: TableStore, lines: DataFrame, cfg: ClvConfig = DEFAULT_CONFIG) -> DataFrame:
    group = store.start_group("daily_state")
    buckets = bucket_names(lines)
    table = group.write(DAILY, _in_buckets(exact_daily(prefix_rollup(lines), cfg), len(buckets)), buckets)
    _write_files(store, group, DAILY_FILES)
    group.commit()
    return table


def merge_into_daily_orders(store: TableStore, loaded: DataFrame, cfg: ClvConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add the exact day totals of not-yet-merged files into the stored table; returns it rounded."""
    fresh = loaded.join(store.read(DAILY_FILES), "file_name", "left_anti")
    group = store.start_group("daily_state", keep_parts=True)
    total = _total_buckets(store, DAILY)
    incoming = group.write("incoming", _in_buckets(exact_daily(prefix_rollup(fresh), cfg), total))
    touched = _touched(incoming)
    if touched:
        merged = store.read(DAILY, touched).unionByName(incoming.drop("part")).groupBy("customer_id", "order_date").agg(
            F.sum("amount").alias("amount"), F.sum("qty").alias("qty")
        )
        group.write(DAILY, _in_buckets(merged, total), touched)
        _write_files(store, group, DAILY_FILES, fresh.select("file_name").distinct())
        group.commit()
    return rounded_daily(store.read(DAILY))


def rounded_daily(exact: DataFrame) -> DataFrame:
    return exact.select(
        "customer_id",
        "order_date",
        F.round("amount", 2).cast("double").alias("order_value"),
        F.col("qty").cast("long").alias("order_qty_articles"),
    )


# -- cleaned days and features ---------------------------------------------------------


def write_clean_state(group: GroupWrite, lines: DataFrame, cfg: ClvConfig = DEFAULT_CONFIG) -> None:
    """Full build of rollup state, cleaned table and feature table, not committed yet."""
    buckets = bucket_names(lines)

    def write(name: str, df: DataFrame) -> DataFrame:
        return group.write(name, _in_buckets(df, len(buckets)), buckets)

    rollup = write(ROLLUP, prefix_rollup(lines.filter(F.col("CustomerID").isNotNull())))
    cleaned = write(CLEANED, clean_from_annotated(annotated_days(rollup, cfg), cfg))
    write(FEATURES, customer_features(cleaned, cfg))


def init_clean_state(store: TableStore, lines: DataFrame, cfg: ClvConfig = DEFAULT_CONFIG) -> None:
    """Full build: rollup state, cleaned table and feature table."""
    group = store.start_group("clean_state")
    write_clean_state(group, lines, cfg)
    _write_files(store, group, CLEAN_FILES)
    group.commit()


def refresh_buckets(
    store: TableStore, group: GroupWrite, fresh: DataFrame, cfg: ClvConfig = DEFAULT_CONFIG
) -> tuple[DataFrame, DataFrame]:
    """Re-clean and re-featurize the customers of ``fresh`` lines, not committed yet.

    Returns the feature rows of these customers before and after.
    """
    total = _total_buckets(store, ROLLUP)
    incoming = prefix_rollup(fresh.filter(F.col("CustomerID").isNotNull()))
    incoming = group.write("incoming", _in_buckets(incoming, total))
    touched = _touched(incoming)
    affected = incoming.select("customer_id").distinct()

    def replace(name: str, affected_rows: DataFrame) -> DataFrame:
        others = store.read(name, touched).join(affected, "customer_id", "left_anti")
        return group.write(name, _in_buckets(others.unionByName(affected_rows), total), touched)

    old = store.read(ROLLUP, touched).join(affected, "customer_id", "left_semi")
    rollup = replace(ROLLUP, _sum_rollups(old.unionByName(incoming.drop("part"))))
    days = annotated_days(rollup.join(affected, "customer_id", "left_semi"), cfg)
    cleaned = replace(CLEANED, clean_from_annotated(days, cfg))
    features = replace(FEATURES, customer_features(cleaned.join(affected, "customer_id", "left_semi"), cfg))
    before = store.read(FEATURES, touched).join(affected, "customer_id", "left_semi")
    return before, features.join(affected, "customer_id", "left_semi")


def refresh_customers(store: TableStore, loaded: DataFrame, cfg: ClvConfig = DEFAULT_CONFIG) -> None:
    """Re-clean and re-featurize only the customers with lines in not-yet-applied files."""
    fresh = loaded.join(store.read(CLEAN_FILES), "file_name", "left_anti")
    group = store.start_group("clean_state", keep_parts=True)
    refresh_buckets(store, group, fresh, cfg)
    _write_files(store, group, CLEAN_FILES, fresh.select("file_name").distinct())
    group.commit()


def _over_lines(sql: str, lines_sql: str) -> str:
    """Point a statement over invoice_lines at another set of invoice lines."""
    return sql.replace("FROM invoice_lines", f"FROM ({lines_sql}) all_lines")


def _incremental_sql() -> dict[str, str]:
    from clvforge.operators.cleaning import CLEAN_ORDERS_SQL, DAILY_ORDERS_SQL, LATEST_ORDER_DATES_SQL
    from clvforge.plans.pipeline import INVOICE_FEATURES_SQL
    from clvforge.sources.feed import INGEST_INVOICE_FEED_SQL

    cols = "InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country"
    loaded = f"SELECT {cols} FROM ({INGEST_INVOICE_FEED_SQL}) ingested"
    combined = f"SELECT {cols} FROM invoice_lines UNION ALL {loaded}"
    return {
        "merge": _over_lines(DAILY_ORDERS_SQL, combined),
        "clean": _over_lines(CLEAN_ORDERS_SQL, combined),
        "features": _over_lines(INVOICE_FEATURES_SQL, combined),
        "latest_loaded": _over_lines(LATEST_ORDER_DATES_SQL, loaded),
    }


# DuckDB statements: the batch results over invoice_lines together with the
# accepted feed lines, which the incremental refreshes must equal.
MERGED_DAILY_ORDERS_SQL = _incremental_sql()["merge"]
INCREMENTAL_CLEAN_ORDERS_SQL = _incremental_sql()["clean"]
INCREMENTAL_FEATURES_SQL = _incremental_sql()["features"]
LATEST_LOADED_ORDERS_SQL = _incremental_sql()["latest_loaded"]
