"""Language identification by cross-parsing against labelled text.

For every language a suffix automaton of a sample of its texts is built. A text
is parsed greedily into the longest phrases that occur in the sample. The
fewer phrases a language needs, the closer it is; the count is normalised by
the length of text and sample, which estimates the cross entropy in bits a
character.
"""

from __future__ import annotations

import dataclasses
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clvforge.llm.common import as_text, in_fold_zero

#: Documents and characters that a language is learned from, at most. All texts are identified.
SAMPLE_DOCUMENTS = 60
SAMPLE_CHARACTERS = 24_000
#: Places in each of these documents that the characters are taken from.
PIECES = 4
#: Characters told apart; rarer ones share one code.
ALPHABET = 62
#: Texts are parsed in blocks of so many characters; a phrase ends with its block.
BLOCK = 1024
UNDETERMINED = "und"


def suffix_automaton(codes: list[int], width: int) -> np.ndarray:
    """Transitions of the automaton of all substrings: table[state, code], 0 where none leads on."""
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in codes:
        now = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in steps[p]:
            steps[p][c] = now
            p = link[p]
        if p >= 0:
            q = steps[p][c]
            if length[q] == length[p] + 1:
                link[now] = q
            else:
                copy = len(steps)
                steps.append(dict(steps[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[now] = copy
                while p >= 0 and steps[p].get(c) == q:
                    steps[p][c] = copy
                    p = link[p]
        last = now
    table = np.zeros((len(steps), width), np.int32)
    for state, own in enumerate(steps):
        table[state, list(own)] = list(own.values())
    return table


@dataclasses.dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    characters: dict[str, int]
    tables: list[np.ndarray]
    bits: list[float]

    @staticmethod
    def learn(samples: dict[str, str]) -> "LanguageModel":
        """Learn from one sample of text per language; ties go to the first in alphabetical order."""
        samples = {k: samples[k].lower() for k in sorted(samples)}
        common = Counter("".join(samples.values())).most_common(ALPHABET)
        characters = {c: i + 1 for i, (c, _) in enumerate(common)}
        # Code 0 is any other character; the last code fills up short blocks and changes nothing.
        tables, width = [], ALPHABET + 2
        for text in samples.values():
            table = suffix_automaton([characters.get(c, 0) for c in text], width)
            table[:, -1] = np.arange(len(table))
            tables.append(table)
        return LanguageModel(list(samples), characters, tables, [np.log2(len(t) + 2) for t in samples.values()])

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Normalised phrases of every text (rows) in every language (columns)."""
        codes = np.zeros(0x110000, np.uint8)
        codes[[ord(c) for c in self.characters]] = list(self.characters.values())
        points = [codes[np.frombuffer(t.lower().encode("utf-32-le", "replace"), "<u4")] for t in texts]
        counts = [-(-len(p) // BLOCK) for p in points]
        blocks = np.full((sum(counts), BLOCK), ALPHABET + 1, np.uint8)
        at = 0
        for own, n in zip(points, counts, strict=True):
            blocks[at : at + n].reshape(-1)[: len(own)] = own
            at += n
        columns = np.ascontiguousarray(blocks.T).astype(np.int32)
        owner = np.repeat(np.arange(len(texts)), counts)
        found = np.zeros((len(texts), len(self.languages)))
        for k, table in enumerate(self.tables):
            flat, start, width = table.reshape(-1), table[0], table.shape[1]
            state, ends = np.zeros(len(blocks), np.int32), np.ones(len(blocks), np.int32)
            for column in columns:
                ahead = flat[state * width + column]
                stuck = (ahead == 0) & (column <= ALPHABET)
                ends += stuck
                state = np.where(stuck, start[column], ahead)
            found[:, k] = np.bincount(owner, ends, len(texts)) * self.bits[k]
        return found / np.maximum([len(p) for p in points], 1)[:, None]

    def identify(self, texts) -> pd.DataFrame:
        """lang_pred and score: how much fewer phrases the best language needs than the next."""
        spoken = [bool(self.languages) and any(map(str.isalpha, t or "")) for t in texts]
        names, scores = [UNDETERMINED] * len(spoken), np.zeros(len(spoken))
        own = np.flatnonzero(spoken)
        batch, size = [], 0
        for i in own:
            batch.append(i)
            size += len(texts[i])
            if size > 1_500_000 or i == own[-1]:
                need = self.phrases([texts[j] for j in batch])
                best = need.argmin(axis=1)
                ordered = np.sort(need, axis=1)
                gap = 1 - ordered[:, 0] / ordered[:, 1] if need.shape[1] > 1 else np.ones(len(need))
                for j, b, s in zip(batch, best, gap, strict=True):
                    names[j], scores[j] = self.languages[b], s
                batch, size = [], 0
        return pd.DataFrame({"lang_pred": names, "score": scores})


def learn_languages(docs: DataFrame, folds: int = 5) -> LanguageModel:
    """Learn every language that has a label outside fold zero, from a bounded sample of its texts.

    Up to SAMPLE_DOCUMENTS documents are chosen by a hash of their id. All of them
    count alike: each gives pieces from hashed places anywhere in its text, or the
    whole of a short text.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & ~in_fold_zero("doc_id", folds))
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.filter(F.length("text") > 0).select("doc_id", "lang")
    chosen = chosen.withColumn("nth", F.row_number().over(first)).filter(F.col("nth") <= SAMPLE_DOCUMENTS)
    chosen = chosen.withColumn("each", F.floor(SAMPLE_CHARACTERS / F.max("nth").over(Window.partitionBy("lang"))).cast("int"))
    # SAMPLE_DOCUMENTS rows a language go to all tasks, so that no text is shuffled.
    places = docs.select("doc_id", "text", F.length("text").alias("length")).join(F.broadcast(chosen), "doc_id")
    size = F.floor(F.col("each") / PIECES).cast("int")
    pieces = [
        F.substring("text", F.pmod(F.xxhash64("doc_id", F.lit(k)), F.col("length") - size + 1).cast("int") + 1, size) for k in range(PIECES)
    ]
    taken = F.when(F.col("length") <= F.col("each"), F.col("text")).otherwise(F.concat_ws("\n", *pieces))
    samples: dict[str, str] = {}
    # One text for each place in the order, also where an id is repeated: SAMPLE_DOCUMENTS a language.
    for row in places.groupBy("lang", "nth").agg(F.min(taken).alias("text")).orderBy("lang", "nth").collect():
        samples[row["lang"]] = samples.get(row["lang"], "") + row["text"] + "\n"
    return LanguageModel.learn(samples)


def identify_languages(docs: DataFrame, model: LanguageModel, folds: int = 5) -> DataFrame:
    """doc_id, held_out, lang_pred and score for every row; ``und`` where a text is null or has no letter.

    Rows with a null or repeated id are identified like any other. An empty table gives an empty table.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = shared.value.identify(part["text"].tolist())
            yield pd.concat([part[["doc_id", "held_out"]], found], axis=1)

    rows = docs.select(as_text("doc_id").alias("doc_id"), in_fold_zero("doc_id", folds).alias("held_out"), "text")
    found = rows.mapInPandas(run, "doc_id string, held_out boolean, lang_pred string, score double")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))
