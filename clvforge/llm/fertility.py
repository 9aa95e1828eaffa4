"""Quality rules on how well a public tokeniser's vocabulary fits a text.

Ordinary prose needs about the same number of tokens per character as other
prose of its language. Garbled text, tables of symbols and foreign scripts break
into short pieces or raw bytes, and repetitive text uses few different tokens.
Three measures show that: characters per token, the share of tokens that stand
for single bytes, and the entropy of the tokens in bits. What is usual comes
from the corpus: each language has bands per length of text, from the quartiles
of all its documents.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvforge.llm.common import stored

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MEASURES = ("chars_per_token", "byte_share", "token_entropy")
#: A text is rejected beyond so many times the distance between the quartiles.
FENCE = 3.0
#: The distance between the quartiles counts as at least this.
LEAST_SPREAD = {"chars_per_token": 0.1, "byte_share": 0.005, "token_entropy": 0.3}
#: Up to so many bands are sent to all tasks, so that a common language is not one task's work.
MOST_BROADCAST = 100_000
#: Groups with fewer different documents reject none.
LEAST_DOCUMENTS = 20


@lru_cache(maxsize=1)
def _pieces(path: str) -> tuple:
    """The tokeniser and which of its ids stand for single bytes, kept between the tasks of a worker."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return model, np.array([model.is_byte(i) for i in range(model.get_piece_size())])


@lru_cache(maxsize=100_000)
def _script_of(char: str) -> str:
    return unicodedata.name(char, "UNNAMED").split(" ")[0].split("-")[0].lower() if char.isalpha() else ""


def main_script(text: str) -> str:
    """The script of most letters, by the first word of their Unicode names; empty without letters."""
    scripts: Counter = Counter()
    for char, count in Counter(text).items():
        scripts[_script_of(char)] += count
    del scripts[""]
    return min(scripts, key=lambda s: (-scripts[s], s), default="")


def word_measures(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, lines that stood before, and words in repeated 3-word windows."""
    words = text.encode().split()
    word_chars = len(text) - sum(map(text.count, WHITE_SPACE))
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts = Counter(windows)
        again = np.array([counts[w] > 1 for w in windows])
        inside = np.zeros(len(words), bool)
        for shift in range(3):
            inside[shift : shift + len(again)] |= again
        repeated = int(inside.sum())
    return len(words), word_chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated


def token_measures(ids: np.ndarray, chars: int, is_byte: np.ndarray) -> tuple[int, float, float, float]:
    """Tokens, characters per token, share of byte tokens, and entropy of the tokens in bits."""
    if not len(ids):
        return 0, 0.0, 0.0, 0.0
    counts = np.unique(ids, return_counts=True)[1]
    entropy = np.log2(len(ids)) - (counts * np.log2(counts)).sum() / len(ids)
    return len(ids), chars / len(ids), float(is_byte[ids].mean()), float(entropy)


def measure_texts(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text", language_column: str | None = "lang") -> DataFrame:
    """Counts of words and measures of tokens for every document.

    ``language`` is that of ``language_column``, or the main script of the text where
    that is null. Words are divided by ASCII white space. A null text counts as empty.
    """
    names = ["id", "language", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens", *MEASURES]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, is_byte = _pieces(model_path)
        for batch in batches:
            rows = []
            for text, language in zip(batch.column(1), batch.column(2), strict=True):
                text, language = text.as_py() or "", language.as_py()
                ids = np.array(model.encode(text), np.int64)
                rows.append((language or main_script(text), *word_measures(text), *token_measures(ids, len(text), is_byte)))
            if rows:
                columns = [pa.array(c) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    language = F.lit(None) if language_column is None else F.col(language_column)
    rows = docs.select(F.col(id_column).alias("id"), text_column, language.cast("string").alias("language"))
    schema = (
        f"id {rows.schema['id'].dataType.simpleString()}, language string, n_words long, word_chars long, n_symbols long, "
        "n_dup_lines long, n_repeat_words long, n_tokens long, chars_per_token double, byte_share double, token_entropy double"
    )
    return rows.mapInArrow(measure, schema).withColumnRenamed("id", id_column)


def length_class():
    """Texts are compared with others of up to twice their tokens, as entropy grows with length."""
    return F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))).cast("int")


def usual_bands(measures: DataFrame) -> DataFrame:
    """``low_`` and ``high_`` limits of every measure per language and length class.

    Documents with equal measures count once, so that many copies of one text do
    not decide what is usual. Quartiles are exact over measures of three decimals.
    """
    rounded = measures.select("language", length_class().alias("length_class"), "n_tokens", *[F.round(m, 3).alias(m) for m in MEASURES])
    quartiles = [F.percentile(m, F.array(F.lit(0.25), F.lit(0.75))).alias(m) for m in MEASURES]
    usual = rounded.distinct().groupBy("language", "length_class").agg(F.count(F.lit(1)).alias("documents"), *quartiles)
    limits = []
    for m in MEASURES:
        low, high = F.col(m)[0], F.col(m)[1]
        reach = FENCE * F.greatest(high - low, F.lit(LEAST_SPREAD[m]))
        limits += [(low - reach).alias(f"low_{m}"), (high + reach).alias(f"high_{m}")]
    return usual.filter(F.col("documents") >= LEAST_DOCUMENTS).select("language", "length_class", *limits)


def judge_texts(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text", language_column: str | None = "lang") -> DataFrame:
    """``measure_texts`` with ``base_failed`` and ``kept`` for every document.

    ``base_failed``: fewer than 50 words, or over half of them in repeated 3-word
    windows. Of the others, a text is rejected if its characters per token lie
    outside the band of its language and length, its byte share above, or its
    entropy below. Every row gives one row, null and repeated ids too; an empty
    table gives an empty one, and other columns are ignored.
    """
    measures = stored(measure_texts(docs, model_path, id_column, text_column, language_column), "text-measures")
    bands = stored(usual_bands(measures), "usual-bands")
    if bands.count() <= MOST_BROADCAST:
        bands = F.broadcast(bands)
    judged = measures.withColumn("length_class", length_class()).join(bands, ["language", "length_class"], "left")
    odd = (
        (F.col("chars_per_token") < F.col("low_chars_per_token"))
        | (F.col("chars_per_token") > F.col("high_chars_per_token"))
        | (F.col("byte_share") > F.col("high_byte_share"))
        | (F.col("token_entropy") < F.col("low_token_entropy"))
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    kept = ~F.col("base_failed") & ~F.coalesce(odd, F.lit(False))
    return judged.withColumn("base_failed", failed).select(*measures.columns, "base_failed", kept.alias("kept"))
