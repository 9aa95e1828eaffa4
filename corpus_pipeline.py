"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, tables_dir)`` and works on all that the stage
before it kept. All but the last return the columns of ``docs`` as they came in,
whatever their names; only texts are cut. Ids may be null or repeated: rows are
told apart by a number of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvforge.llm import exact, packing, passages, quality, simhash
from clvforge.llm.common import stored, with_row_ids
from clvforge.llm.jobs import BYTE_VOCABULARY, END_ID, vocabulary_path
from clvforge.sources.tables import read_table


def _apart(docs: DataFrame) -> DataFrame:
    """Id and text for the operators, and the whole row in ``document``, out of reach of the columns that they add."""
    return docs.select("doc_id", "text", F.struct(*docs.columns).alias("document"))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.fit_on_labels(docs, read_table(spark, tables_dir, "labels"))
    return quality.score(_apart(docs), model).filter("predicted = 1").select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the newest of all documents with equal texts, and one row of it if it was loaded twice."""
    return exact.mark_duplicates(_apart(docs)).filter("kept").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of every group of near copies."""
    rows = with_row_ids(_apart(docs))
    groups = simhash.near_duplicate_groups(rows, words=4, radius=4, id_column="row_id")
    dropped = groups.filter("doc_id != component_id").select(F.col("doc_id").alias("row_id"))
    return rows.join(dropped, "row_id", "left_anti").select("document.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the passages that stand earlier in the corpus out of the texts.

    Characters that a cut splits go too. Documents stay even if no text is left.
    """
    rows = with_row_ids(_apart(docs))
    kept = passages.without_repeats(rows, id_column="row_id").select(F.col("doc_id").alias("row_id"), F.col("kept_text").alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    cut = rows.select("row_id", "document").join(kept, "row_id")
    return cut.select(*[changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the tokenised documents into sequences of 1024 tokens."""
    rows = with_row_ids(docs.select("doc_id", "text"))
    packed = packing.pack_documents(rows.select(F.col("row_id").alias("doc_id"), "text"), vocabulary_path(BYTE_VOCABULARY), END_ID)
    ids = rows.select("row_id", "doc_id")
    return packed.withColumnRenamed("doc_id", "row_id").join(ids, "row_id").select(packed.columns)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("suffix-array dedup", cut_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; every stage's result is stored before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
