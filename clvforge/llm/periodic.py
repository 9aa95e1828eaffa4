"""Periodic runs: stretches of words that repeat with a period, such as looping or templated text.

A run with period p covers two neighbouring points of the grid 0, p, 2p, ...,
so comparing the text with itself at those points, for every p up to half its
length, finds every run in n log n comparisons. A comparison asks how far two
positions agree in both directions. Only suffixes at positions of a difference
cover are sorted for that: from any two positions, a few words lead to two
sorted ones, and the least common prefix between their ranks gives the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Every difference modulo 13 is one of two members of the cover.
MODULUS = 13
COVER = np.array([0, 1, 3, 9])
#: Texts are searched together in batches of about so many words.
BATCH_WORDS = 200_000
#: Pairs of grid points compared at once.
GRID_PAIRS = 4_000_000


def _steps_to_cover() -> np.ndarray:
    """How many steps lead from two residues to two members of the cover."""
    covered = np.isin(np.arange(MODULUS), COVER)
    step = np.arange(MODULUS)
    first, second = np.meshgrid(step, step, indexing="ij")
    both = covered[(first[..., None] + step) % MODULUS] & covered[(second[..., None] + step) % MODULUS]
    return both.argmax(axis=2)


STEPS = _steps_to_cover()


class CommonExtensions:
    """Answers how many symbols two different positions of a sequence have in common from there on.

    Symbols must be 0 or more.
    """

    def __init__(self, symbols: np.ndarray):
        self.n = len(symbols)
        self.text = np.concatenate([symbols, np.full(MODULUS, -1, symbols.dtype)])
        at = np.flatnonzero(np.isin(np.arange(self.n) % MODULUS, COVER))
        self.ranks, order, levels = self._sorted_samples(at)
        self.least = [self._neighbours(order, levels)]
        width = 1
        while 2 * width <= len(order):
            self.least.append(np.minimum(self.least[-1][:-width], self.least[-1][width:]))
            width *= 2

    def _sorted_samples(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        """Ranks by position, positions in order, and the ranks by prefixes of 13, 26, 52, ... symbols."""
        heads = [self.text[at + k] for k in range(MODULUS)]
        sort = np.lexsort(heads[::-1])
        order = at[sort]
        new = np.ones(len(at), bool)
        new[1:] = np.logical_or.reduce([h[sort[1:]] != h[sort[:-1]] for h in heads])
        ranks = np.full(self.n + 1, -1, np.int32)
        # Equal prefixes share the rank of the first of them.
        ranks[order] = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
        levels, size = [(MODULUS, ranks)], MODULUS
        while True:
            tied = ~new
            tied[:-1] |= ~new[1:]
            tied = np.flatnonzero(tied)
            if not len(tied):
                return ranks, order, levels
            own, following = ranks[order[tied]], ranks[np.minimum(order[tied] + size, self.n)]
            sort = np.lexsort((following, own))
            order[tied] = order[tied][sort]
            own, following = own[sort], following[sort]
            new[tied[1:]] = (own[1:] != own[:-1]) | (following[1:] != following[:-1])
            ranks = ranks.copy()
            ranks[order] = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
            size *= 2
            levels.append((size, ranks))

    def _neighbours(self, order: np.ndarray, levels: list) -> np.ndarray:
        """The common prefix of each sample in order with the one before it; 0 for the first."""
        before, after = order[:-1], order[1:]
        common = np.zeros(len(before), np.int64)
        for size, ranks in reversed(levels):
            common += size * (ranks[before + common] == ranks[after + common])
        open_ = np.arange(len(before))
        for _ in range(MODULUS):
            open_ = open_[self.text[before[open_] + common[open_]] == self.text[after[open_] + common[open_]]]
            common[open_] += 1
        return np.concatenate([[0], common]).astype(np.int32)[: len(order)]

    def _between_samples(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        ranks = self.ranks[a], self.ranks[b]
        low, high = np.minimum(*ranks) + 1, np.maximum(*ranks) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        common = np.zeros(len(a), np.int64)
        for k in np.unique(level):
            own = level == k
            common[own] = np.minimum(self.least[k][low[own]], self.least[k][high[own] - (1 << int(k))])
        return common

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal symbols from each pair of positions on; position n is the end."""
        found = np.zeros(len(a), np.int64)
        open_ = np.flatnonzero(self.text[a] == self.text[b])
        steps = STEPS[a[open_] % MODULUS, b[open_] % MODULUS]
        for step in range(MODULUS):
            synchronised = open_[steps == step]
            found[synchronised] = step + self._between_samples(a[synchronised] + step, b[synchronised] + step)
            left = steps > step
            open_, steps = open_[left], steps[left]
            same = self.text[a[open_] + step] == self.text[b[open_] + step]
            found[open_[~same]] = step
            open_, steps = open_[same], steps[same]
        return found


def _grid(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions a, a + p of neighbouring grid points, and p, for all texts that stand one after another."""
    half = sizes // 2
    text = np.repeat(np.arange(len(sizes)), half)
    period = np.arange(half.sum()) - np.repeat(np.cumsum(half) - half, half) + 1
    start = (np.cumsum(sizes) - sizes)[text]
    points = (sizes[text] - 1) // period
    ends = np.cumsum(points)
    cuts = np.searchsorted(ends, np.arange(GRID_PAIRS, ends[-1] if len(ends) else 0, GRID_PAIRS), side="right")
    for part in np.split(np.arange(len(period)), np.unique(cuts)):
        count = points[part]
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        periods = np.repeat(period[part], count)
        yield np.repeat(start[part], count) + within * periods, periods


def find_runs(words: np.ndarray, sizes: np.ndarray, least: int = 12) -> pd.DataFrame:
    """All runs of ``least`` words or more in texts that stand one after another.

    ``words`` are numbers from 0 on, ``sizes`` the words of each text. Returns text,
    start within the text, length and period, in order of text, start and period.
    """
    texts = np.repeat(np.arange(len(sizes)), sizes)
    # The same word has a number of its own in each text, so nothing matches across texts.
    symbols = words + texts * (int(words.max(initial=0)) + 1)
    pairs = []
    for a, period in _grid(sizes):
        same = symbols[a] == symbols[a + period]
        pairs.append((a[same], period[same]))
    a, period = (np.concatenate(c) if pairs else np.zeros(0, np.int64) for c in zip(*pairs, strict=True))
    onward = CommonExtensions(symbols).common(a, a + period)
    # A run holds two whole periods and ``least`` words; the common part before a makes up for what is missing.
    missing = np.maximum(period, least - period) - onward
    backward = CommonExtensions(np.ascontiguousarray(symbols[::-1])).common(len(symbols) - a, len(symbols) - a - period)
    found = backward >= missing
    a, period, onward, backward = a[found], period[found], onward[found], backward[found]
    runs = pd.DataFrame({"start": a - backward, "length": backward + period + onward, "period": period})
    # Multiples of a run's period give the same stretch.
    runs = runs.sort_values("period").drop_duplicates(["start", "length"]).sort_values(["start", "period"], ignore_index=True)
    runs.insert(0, "text", texts[runs["start"]])
    runs["start"] -= (np.cumsum(sizes) - sizes)[runs["text"]]
    return runs


def _after_first_period(runs: pd.DataFrame, sizes: np.ndarray) -> np.ndarray:
    """Whether each word lies in a run, after the run's first period."""
    first = (np.cumsum(sizes) - sizes)[runs["text"]] + runs["start"]
    change = np.zeros(sizes.sum() + 1, np.int64)
    np.add.at(change, first + runs["period"], 1)
    np.add.at(change, first + runs["length"], -1)
    return np.cumsum(change)[:-1] > 0


def _search(words: list[list[bytes]], least: int) -> tuple[list[pa.Array], list[bytes]]:
    sizes = np.array([len(w) for w in words], np.int64)
    flat = np.empty(sizes.sum(), object)
    flat[:] = [w for ws in words for w in ws]
    runs = find_runs(pd.factorize(flat)[0].astype(np.int64), sizes, least)
    again = _after_first_period(runs, sizes)
    collapsed, starts = [b" ".join(w) for w in words], np.cumsum(sizes) - sizes
    for text in runs["text"].unique():
        part = slice(starts[text], starts[text] + sizes[text])
        collapsed[text] = b" ".join(flat[part][~again[part]])
    ends = np.searchsorted(runs["text"], np.arange(len(words) + 1)).astype(np.int32)
    fields = ["start", "length", "period"]
    rows = pa.StructArray.from_arrays([pa.array(runs[f], pa.int64()) for f in fields], fields)
    return pa.ListArray.from_arrays(pa.array(ends), rows), collapsed


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: int = 12) -> DataFrame:
    """The id, ``runs`` and ``collapsed_text`` of every document.

    Words are divided by ASCII white space. ``runs`` holds start, length and
    period of each run of ``least`` words or more and at least two periods, in
    order of start and period; start counts words from 0. ``collapsed_text`` has
    one space between words and only the first period of every run. A null text
    counts as empty and has no run. Ids may be null or repeated: each row gives
    one row. Other columns are ignored, and an empty table gives an empty one.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, at, words, size = batch.column(1), 0, [], 0
            for i in range(len(texts)):
                words.append((texts[i].as_py() or b"").split())
                size += len(words[-1])
                if size >= BATCH_WORDS or i == len(texts) - 1:
                    runs, collapsed = _search(words, least)
                    ids = batch.column(0).slice(at, len(words))
                    yield pa.RecordBatch.from_arrays([ids, runs, pa.array(collapsed, pa.binary())], ["id", "runs", "collapsed"])
                    at, words, size = i + 1, [], 0

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    runs = "array<struct<start: bigint, length: bigint, period: bigint>>"
    found = rows.mapInArrow(search, f"id {id_type}, runs {runs}, collapsed binary")
    return found.select(F.col("id").alias(id_column), "runs", F.col("collapsed").cast("string").alias("collapsed_text"))
