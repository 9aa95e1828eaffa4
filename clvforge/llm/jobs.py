"""Jobs over the corpus tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvforge.llm import bpe, embeddings, exact, fertility, frames, hmm, language, packing, passages, periodic, quality, simhash
from clvforge.llm.common import in_fold_zero
from clvforge.llm.tokens import word_ids
from clvforge.sources.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
#: The id that ends a document.
END_ID = 2


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def write_token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents as seekable binary files and digest what they hold."""
    path = vocabulary_path(WORD_VOCABULARY)

    def encoder():
        remembered = word_ids(path)
        end = np.array([END_ID], "<u4").tobytes()
        return lambda texts: [np.frombuffer(ids + end, "<u4") for ids in remembered.encode(texts)]

    manifest = frames.write_token_files(read_table(spark, tables_dir, "documents"), encoder, id_bytes=2)
    return frames.token_digests(manifest)


def encode_and_decode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents by backtracking BPE and decode them again."""
    return bpe.round_trip_digests(read_table(spark, tables_dir, "documents"), vocabulary_path(WORD_VOCABULARY))


def pack_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all tokenised documents into sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), vocabulary_path(BYTE_VOCABULARY), END_ID)


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the documents whose texts are equal but for the case of A-Z, and keep the newest of each group."""
    return exact.duplicate_ids(read_table(spark, tables_dir, "documents"))


def simhash_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the documents whose SimHash fingerprints of 4-word shingles differ in at most 4 bits."""
    return simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"), words=4, radius=4)


def embedding_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link the vectors whose cosine is 0.9 or more and keep one of each group."""
    return embeddings.near_vectors(read_table(spark, tables_dir, "embeddings"))


def identify_language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify the language of every document from labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    return language.identify_languages(docs, language.learn_languages(docs))


def score_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the quality of every document with a model of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.fit_on_labels(docs, read_table(spark, tables_dir, "labels"))
    scored = quality.score(docs, model)
    return scored.select("doc_id", in_fold_zero("doc_id", 5).alias("held_out"), "score", "predicted")


def language_model_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a hidden Markov language model beside a unigram model."""
    return hmm.score_texts(read_table(spark, tables_dir, "documents"))


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove all bytes of passages that stand earlier in the corpus, and digest what is left."""
    return passages.without_repeats(read_table(spark, tables_dir, "documents")).drop("kept_text")


def text_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by its repeated words and by how well a tokeniser's vocabulary fits it."""
    return fertility.judge_texts(read_table(spark, tables_dir, "documents"), vocabulary_path(PIECE_VOCABULARY))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """The longest periodic run of every document, and digests of all its runs and of the text without repeats."""
    found = periodic.periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), -r["start"], -r["period"])))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.col2")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.col3")).alias("period"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed_text"), 256).alias("collapsed_sha256"),
    )
    exponent = F.floor(1000 * F.col("length") / F.col("period")).alias("exponent_milli")
    return rows.select("doc_id", "n_runs", "start", "length", "period", exponent, "runs_sha256", "collapsed_sha256")
