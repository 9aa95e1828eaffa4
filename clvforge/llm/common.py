"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clvforge.sources.tables import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new folder in the cluster's shared folder."""
    return f"{shared_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df`` written to the shared folder and read back.

    Later steps then neither recompute them nor depend on the executors that made them.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_fold_zero(id_column: str, folds: int) -> Column:
    """Whether crc32 of the id as text leaves remainder 0; such rows are held out of training."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == 0, F.lit(False))


def as_text(id_column: str) -> Column:
    """An id for the way through pandas, which would round large integers beside a null."""
    return F.col(id_column).cast("string")


def _ids_are_clear(docs: DataFrame, id_column: str) -> bool:
    """Whether no id is null or repeated."""
    return docs.groupBy(id_column).count().filter(F.col(id_column).isNull() | (F.col("count") > 1)).isEmpty()


def with_clear_ids(rows: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``operator(rows)``, which joins on ``doc_id``, also where ids are null or repeated.

    The operator then sees row numbers instead, which go up with the id, and the
    ids are given back to its result.
    """
    if _ids_are_clear(rows, "doc_id"):
        return operator(rows)
    numbered = with_row_ids(rows)
    found = operator(numbered.withColumn("doc_id", F.col("row_id")).drop("row_id"))
    ids = numbered.select("row_id", F.col("doc_id").alias("given_id"))
    return found.join(ids, found["doc_id"] == ids["row_id"]).withColumn("doc_id", F.col("given_id")).select(found.columns)


def with_row_ids(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with a ``row_id`` that no two rows share, is never null and goes up with the id.

    It is the id itself if that is unique and never null. If not, the sorted rows
    are numbered, those without an id last, and stored so that the numbers stay.
    """
    if _ids_are_clear(docs, id_column):
        return docs.withColumn("row_id", F.col(id_column).cast("long"))
    # The text's hash divides many rows of one id among the tasks that sort.
    ordered = docs.orderBy(F.col(id_column).asc_nulls_last(), F.xxhash64(text_column))
    return stored(ordered.withColumn("row_id", F.monotonically_increasing_id()), "numbered-rows")
