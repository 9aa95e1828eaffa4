"""Large CSV files with line breaks inside quoted fields, read by many tasks a file.

A line begins a record when the quotes before it in its file are even in
number. Quotes are therefore counted per block of a file, the counts are summed
up along the file, and each block then finds its own records. Only a record
that crosses the border of two blocks is put together afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clvforge.schemas import INVOICE_LINES
from clvforge.sources.csv_io import EXACT_READ

# A whole quoted field, with doubled quotes inside.
_QUOTED_FIELD = r'(?<![^,])"[^"]*+(?:""[^"]*+)*+"(?![^,\r])'


def _joined(order: str) -> Column:
    pieces = F.array_sort(F.collect_list(F.struct(order, "text")))
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "\n").alias("text")


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Physical lines with their file, block, place within the block and number of quotes."""
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("text"),
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).cast("long").alias("quotes"),
    )


def _quotes_before(lines: DataFrame) -> DataFrame:
    """Per block: the quotes before it in its file. A file with a quote left open fails the load."""
    counts = lines.groupBy("file", "block").agg(F.sum("quotes").alias("own"))
    in_file = Window.partitionBy("file")
    before = F.sum("own").over(in_file.orderBy("block")) - F.col("own")
    left_open = F.sum("own").over(in_file) % 2 == 1
    error = F.raise_error(F.concat(F.lit("malformed CSV, a quote is never closed: "), F.col("file"))).cast("long")
    return counts.select("file", "block", "own", F.when(left_open, error).otherwise(before).alias("before"))


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the files as ``text``, line breaks included; empty lines are left out."""
    lines = _lines(spark, path)
    in_block = Window.partitionBy("file", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    begins = (F.col("before") + F.sum("quotes").over(in_block) - F.col("quotes")) % 2 == 0
    placed = lines.join(_quotes_before(lines), ["file", "block"]).withColumn("begins", begins)
    # A line that begins a record and closes its quotes is a record by itself, as most lines are.
    alone = F.col("begins") & (F.col("quotes") % 2 == 0)
    records = (
        placed.filter(~alone)
        .withColumn("begin", F.last(F.when(F.col("begins"), F.col("place")), ignorenulls=True).over(in_block))
        .groupBy("file", "block", "begin")
        .agg(_joined("place"), F.sum("quotes").alias("quotes"))
    )
    # A record in pieces has an odd number of quotes where it begins, and no beginning after that.
    in_pieces = F.col("begin").isNull() | (F.col("quotes") % 2 == 1)
    along_file = Window.partitionBy("file").orderBy("block", F.col("begin").asc_nulls_first())
    crossing = (
        records.filter(in_pieces)
        .withColumn("record", F.count("begin").over(along_file))
        .groupBy("file", "record")
        .agg(_joined("block"))
    )
    broken = records.filter(~in_pieces).select("text").unionByName(crossing.select("text"))
    return placed.filter(alone).select("text").unionByName(broken).filter(~F.col("text").isin("", "\r"))


def load_csv_in_blocks(spark: SparkSession, path: str, schema: T.StructType = INVOICE_LINES) -> DataFrame:
    """Headerless CSV as ``load_csv`` reads it with ``line_breaks``, with many tasks sharing a large file.

    The text is shuffled for this, and a megabyte costs several times the work
    of ``load_csv``. It pays where single files are so large that one task would
    take too long and many cores are free. Quotes must enclose whole fields:
    a quote inside an unquoted field fails the load, as it hides where records
    begin.
    """
    text = F.col("text")
    stray = F.regexp_replace(text, _QUOTED_FIELD, "").contains('"')
    error = F.raise_error(F.concat(F.lit("malformed CSV, a quote inside an unquoted field: "), F.substring(text, 1, 200)))
    checked = F.when(text.contains('"') & stray, error.cast("string")).otherwise(text)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    return csv_records(spark, path).select(F.from_csv(checked, ddl, EXACT_READ).alias("row")).select("row.*")
