"""The loaded, cleaned and feature tables, left readable by name in the session's catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clvforge.config import DEFAULT_CONFIG, ClvConfig
from clvforge.operators.cleaning import clean_orders
from clvforge.operators.features import customer_features
from clvforge.schemas import DECLARED_TYPES
from clvforge.sources.feed import declared_schemas
from clvforge.sources.tables import TableStore, read_table

GROUP = "named_tables"


def _declared(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def point_table(spark: SparkSession, name: str, schema: T.StructType, path: str) -> None:
    """Make ``name`` read the Parquet files at ``path``; files that it read before stay where they are."""
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
        return
    if [(f.name, f.dataType) for f in spark.table(name).schema] != [(f.name, f.dataType) for f in schema]:
        raise ValueError(f"table {name!r} exists with other columns")
    spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)


def publish_named_tables(
    lines: DataFrame, schemas: dict[str, T.StructType], store: TableStore, cfg: ClvConfig = DEFAULT_CONFIG
) -> None:
    """Write data_source, data_cleaned and features_n_target in their declared schemas and name them.

    All three are written in full before the first name is switched over, so a
    run that stops while writing leaves the tables as they were.
    """
    group = store.start_group(GROUP)
    group.write("data_source", _declared(lines, schemas["data_source"]))
    cleaned = group.write("data_cleaned", _declared(clean_orders(lines, cfg), schemas["data_cleaned"]))
    group.write("features_n_target", _declared(customer_features(cleaned, cfg), schemas["features_n_target"]))
    group.commit()
    for name in ("data_source", "data_cleaned", "features_n_target"):
        point_table(lines.sparkSession, name, schemas[name], f"{group.path}/{name}")


def column_profile(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per column of the named tables: type, rows, and rows in which it is filled."""
    words = {t: word for word, t in DECLARED_TYPES.items()}
    rows = []
    for name in names:
        table = spark.table(name)
        counts = table.agg(F.count(F.lit(1)), *[F.count(F.col(c)) for c in table.columns]).first()
        rows += [(name, i, f.name, words[f.dataType], counts[0], counts[i]) for i, f in enumerate(table.schema, 1)]
    return spark.createDataFrame(
        rows, "table_name string, position long, field_name string, field_type string, n_rows long, n_filled long"
    )


def publish_named_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the loaded, cleaned and feature tables by name and profile their columns as read back."""
    schemas = declared_schemas(read_table(spark, tables_dir, "field_specs"))
    publish_named_tables(read_table(spark, tables_dir, "invoice_lines"), schemas, TableStore.for_session(spark))
    return column_profile(spark, ["data_source", "data_cleaned", "features_n_target"])
