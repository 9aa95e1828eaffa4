"""A hidden Markov language model with an open vocabulary.

The model walks through latent states; each state emits symbols. Common words
are symbols of their own, all others share a symbol by their last two bytes,
and a word's share within its symbol is its smoothed count in the training
texts. Word counts come from all training texts. Baum-Welch runs as Spark jobs:
every task counts expected transitions and emissions of its own texts, and the
counts are summed in the cluster. A text's likelihood is exact: the forward
recursion, scaled at every step, runs over the whole text.
"""

from __future__ import annotations

import dataclasses
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clvforge.llm.common import in_fold_zero, stored, with_clear_ids

END = b"\n"  # no word holds white space
STATES = 8
#: Words with a symbol of their own, and symbols that the others share.
OWN_SYMBOLS, SHARED_SYMBOLS = 2000, 512
SYMBOLS = OWN_SYMBOLS + SHARED_SYMBOLS
#: Words whose counts every task knows; the counts of all others are joined.
KNOWN_EVERYWHERE = 250_000
#: Texts are trained on in parts of so many tokens, and scored as a whole.
PART = 256
#: Rounds of training, each on all training texts.
ROUNDS = 6
SMOOTHING = 0.1


def words(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case, split at ASCII white space, and then the end."""
    return [*(text or "").encode().lower().split(), END]


def count_words(texts: DataFrame) -> DataFrame:
    """word (binary) and n over all rows of ``texts`` (text)."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Counter()
        for part in parts:
            for text in part["text"]:
                found.update(words(text))
                if len(found) > 500_000:
                    yield frame(found)
                    found = Counter()
        yield frame(found)

    def frame(found: Counter) -> pd.DataFrame:
        return pd.DataFrame({"word": list(found), "n": np.fromiter(found.values(), np.int64, len(found))})

    return texts.mapInPandas(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def shared_symbol(word: bytes) -> int:
    return OWN_SYMBOLS + zlib.crc32(word[-2:]) % SHARED_SYMBOLS


def _shared_symbol(word: Column) -> Column:
    return (F.crc32(F.substring(word, -2, 2)) % SHARED_SYMBOLS + OWN_SYMBOLS).cast("int")


@dataclasses.dataclass
class Vocabulary:
    """The most common words with their counts, commonest first, and the totals of each symbol."""

    place: dict[bytes, int]
    counts: np.ndarray
    total: int
    distinct: int
    symbol_total: np.ndarray
    symbol_distinct: np.ndarray

    @staticmethod
    def of(counts: DataFrame) -> "Vocabulary":
        # Words by the size of their count, a few hundred rows, say from which size on they all fit.
        size = F.floor(F.log2("n") * 8)
        sizes = counts.groupBy(size.alias("size")).count().toPandas().sort_values("size", ascending=False)
        fitting = sizes["size"][sizes["count"].cumsum() <= KNOWN_EVERYWHERE]
        least = int(fitting.min()) if len(fitting) else None
        top = counts.filter(size >= least if least is not None else F.lit(False)).toPandas()
        top = top.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
        own = [bytes(w) for w in top["word"].iloc[:OWN_SYMBOLS]]
        totals = counts.groupBy(_shared_symbol(F.col("word")).alias("s")).agg(F.sum("n").alias("n"), F.count("n").alias("v"))
        total, distinct = np.zeros(SYMBOLS, np.int64), np.zeros(SYMBOLS, np.int64)
        for row in totals.collect():  # at most SHARED_SYMBOLS rows
            total[row["s"]], distinct[row["s"]] = row["n"], row["v"]
        everything = int(total.sum()), int(distinct.sum())
        for word, n in zip(own, top["n"], strict=False):
            total[shared_symbol(word)] -= n
            distinct[shared_symbol(word)] -= 1
        place = {bytes(w): i for i, w in enumerate(top["word"])}
        return Vocabulary(place, top["n"].to_numpy(np.int64), *everything, total, distinct)


def code_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per text: its symbols, sums over its common words, and its other words.

    ``base`` and ``within`` add up log10(count + smoothing) over the common
    words, ``within`` only over those that share a symbol, and takes away the
    log10 total of the symbol for every word that shares one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        v = shared.value
        place = v.place.get
        symbol = np.array([i if i < OWN_SYMBOLS else shared_symbol(w) for w, i in v.place.items()] or [0], np.uint16)
        logs = np.log10(np.append(v.counts, 1) + SMOOTHING)
        symbol_logs = np.log10(v.symbol_total + SMOOTHING * (v.symbol_distinct + 1))
        for part in parts:
            rows = []
            for text in part["text"]:
                found = words(text)
                at = np.fromiter([place(w, -1) for w in found], np.int64, len(found))
                symbols, other = symbol[at], np.flatnonzero(at < 0)
                rare = [found[i] for i in other.tolist()]
                symbols[other] = [shared_symbol(w) for w in rare]
                common = at[at >= 0]
                within = logs[common[common >= OWN_SYMBOLS]].sum() - symbol_logs[symbols[symbols >= OWN_SYMBOLS]].sum()
                rows.append((len(found), len(common), logs[common].sum(), within, symbols.tobytes(), rare))
            found = pd.DataFrame(rows, columns=["n_tokens", "n_common", "base", "within", "symbols", "rare"])
            yield pd.concat([part[["doc_id", "held_out"]], found], axis=1)

    columns = "doc_id long, held_out boolean, n_tokens long, n_common long, base double, within double"
    return docs.mapInPandas(run, f"{columns}, symbols binary, rare array<binary>")


@dataclasses.dataclass
class HiddenMarkov:
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # symbol, state

    @staticmethod
    def first(symbol_counts: np.ndarray) -> "HiddenMarkov":
        """States that stay for a while and emit all symbols, each with preferences of its own."""
        rng = np.random.default_rng(0)
        emit = (symbol_counts + SMOOTHING)[:, None] * rng.gamma(1.0, 1.0, (SYMBOLS, STATES)) + 1e-9
        move = np.full((STATES, STATES), 0.1 / (STATES - 1)) + np.eye(STATES) * (0.9 - 0.1 / (STATES - 1))
        return HiddenMarkov(np.full(STATES, 1 / STATES), move, emit / emit.sum(axis=0))

    def log10(self, texts: list[np.ndarray]) -> np.ndarray:
        """log10 likelihood of every whole symbol sequence."""
        lengths = np.array([len(t) for t in texts])
        order = np.argsort(-lengths, kind="stable")
        flat, starts = np.concatenate([texts[i] for i in order]), np.zeros(len(texts), np.int64)
        starts[1:] = np.cumsum(lengths[order])[:-1]
        going = np.searchsorted(-lengths[order], -np.arange(lengths.max()), side="left")  # longer than t
        state, total = np.broadcast_to(self.start, (len(texts), STATES)), np.zeros(len(texts))
        for t, n in enumerate(going.tolist()):
            state = (state[:n] if t == 0 else state[:n] @ self.move) * self.emit[flat[starts[:n] + t]]
            scale = state.sum(axis=1)
            total[:n] += np.log10(scale)
            state = state / scale[:, None]
        out = np.empty(len(texts))
        out[order] = total
        return out

    def expected(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, moves and emissions over parts of equal length, by forward and backward recursion."""
        symbols = np.stack(texts, axis=1)  # step, text
        steps, n = symbols.shape
        emitted = self.emit[symbols]
        forward = np.empty((steps, n, STATES))
        scale = np.empty((steps, n, 1))
        state = self.start * emitted[0]
        for t in range(steps):
            if t:
                state = (forward[t - 1] @ self.move) * emitted[t]
            scale[t] = state.sum(axis=1, keepdims=True)
            forward[t] = state / scale[t]
        moves, back = np.zeros((STATES, STATES)), np.ones((n, STATES))
        for t in range(steps - 1, 0, -1):
            ahead = emitted[t] * back / scale[t]
            moves += forward[t - 1].T @ ahead
            forward[t] *= back
            back = ahead @ self.move.T
        forward[0] *= back
        flat = symbols.reshape(-1)
        emits = np.stack([np.bincount(flat, forward[:, :, k].reshape(-1), SYMBOLS) for k in range(STATES)], axis=1)
        return forward[0].sum(axis=0), moves * self.move, emits


def parts_by_length(texts: list[bytes]) -> Iterator[list[np.ndarray]]:
    """Parts of at most PART symbols, in batches of equal length."""
    by_length: dict[int, list[np.ndarray]] = {}
    for raw in texts:
        symbols = np.frombuffer(raw, np.uint16)
        for at in range(0, len(symbols), PART):
            part = symbols[at : at + PART]
            same = by_length.setdefault(len(part), [])
            same.append(part)
            if len(same) * len(part) >= 1 << 18:
                yield by_length.pop(len(part))
    yield from by_length.values()


def baum_welch_round(coded: DataFrame, model: HiddenMarkov) -> HiddenMarkov:
    """One round: expected counts by task, summed in the cluster, then normalised."""
    shared = coded.sparkSession.sparkContext.broadcast(model)

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = [np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((SYMBOLS, STATES))]
        for part in parts:
            for batch in parts_by_length(part["symbols"].tolist()):
                for sum_, counted in zip(total, shared.value.expected(batch), strict=True):
                    sum_ += counted
        values = np.concatenate([t.reshape(-1) for t in total])
        place = np.flatnonzero(values)
        yield pd.DataFrame({"place": place, "value": values[place]})

    summed = coded.select("symbols").mapInPandas(run, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    found = summed.toPandas()  # a row per parameter
    values = np.zeros(STATES + STATES * STATES + SYMBOLS * STATES)
    values[found["place"]] = found["value"]
    start, move, emit = np.split(values, [STATES, STATES + STATES * STATES])
    start, move, emit = start + 0.01, move.reshape(STATES, STATES) + 0.01, emit.reshape(SYMBOLS, STATES) + 0.01
    return HiddenMarkov(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def score_texts(docs: DataFrame, folds: int = 10, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 likelihood of every whole text, learned from the texts outside fold zero.

    Columns: doc_id, held_out, n_tokens, n_known (tokens that occur in the
    training texts), train_tokens, base_score (the smoothed unigram model) and
    score (the hidden Markov model). A null text counts as empty and has one
    token, its end. Every row is scored, also those with a null or repeated id.
    An empty table gives an empty table.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return with_clear_ids(rows.select("doc_id", in_fold_zero("doc_id", folds).alias("held_out"), "text"), _score_rows)


def _score_rows(rows: DataFrame) -> DataFrame:
    counts = stored(count_words(rows.filter("NOT held_out").select("text")), "word-counts")
    vocabulary = Vocabulary.of(counts)
    coded = stored(code_texts(rows, vocabulary), "coded-texts")

    training = coded.filter("NOT held_out")
    symbol_counts = vocabulary.symbol_total.copy()
    own = vocabulary.counts[:OWN_SYMBOLS]
    symbol_counts[: len(own)] = own
    model = HiddenMarkov.first(symbol_counts)
    for _ in range(ROUNDS):
        model = baum_welch_round(training, model)
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            likely = shared.value.log10([np.frombuffer(s, np.uint16) for s in part.pop("symbols")]) if len(part) else []
            yield part.assign(path=likely)

    scalars = "doc_id long, held_out boolean, n_tokens long, n_common long, base double, within double"
    scored = coded.drop("rare").mapInPandas(run, f"{scalars}, path double")

    # Words that not every task knows get their counts by a join; repeats within a text are joined once.
    rare = coded.select("doc_id", F.explode("rare").alias("word")).join(counts, "word", "left")
    log = F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)
    rare = rare.groupBy("doc_id").agg(F.sum(log).alias("rare"), F.count("n").alias("n_rare_known"))
    every = float(np.log10(vocabulary.total + SMOOTHING * (vocabulary.distinct + 1)))
    rest = F.coalesce("rare", F.lit(0.0))
    return scored.join(rare, "doc_id", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("base") + rest - F.col("n_tokens") * every).alias("base_score"),
        (F.col("path") + F.col("within") + rest).alias("score"),
    )
