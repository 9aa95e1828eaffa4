"""Hard negatives for contrastive training: rows of other labels that score nearly as high as true partners.

Anchors meet all rows in blocks, by matrix products. Each block passes on only
the partners that can still be among an anchor's first, so the shuffle grows
with anchors times blocks and not with all pairs. What is left is shuffled by
anchor and sorted by falling score and id within partitions. One pass over it
opens a window for every positive partner and fills it with the negatives that
follow, so no anchor's partners are ever held together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clvforge.llm.common import stored

#: Rows in a block, about.
BLOCK_ROWS = 8192
#: Anchors that meet a block at once, about.
ANCHOR_ROWS = 1024
#: Components are scored as whole multiples of 1 / 256, so that sums do not depend on their order.
SCALE = 256


def whole_vectors(packed: bytes, number: np.dtype, rows: int) -> np.ndarray:
    """Vectors in whole multiples of 1 / SCALE, in the smallest type whose products are exact."""
    vectors = np.floor(np.frombuffer(packed, number).reshape(rows, -1).astype(np.float64) * SCALE)
    largest = np.abs(vectors).max(initial=0)
    return vectors.astype(np.float32) if largest**2 * max(vectors.shape[1], 1) < 2**24 else vectors


def first_per_row(row: np.ndarray, most: int) -> np.ndarray:
    """Whether each cell is among the first ``most`` of its row; cells of a row stand together."""
    at = np.arange(len(row))
    new = np.ones(len(row), bool)
    new[1:] = row[1:] != row[:-1]
    return at - np.maximum.accumulate(np.where(new, at, 0)) < most


def cells_in_order(scores: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and score of the wanted cells by row, falling score and column."""
    row, column = np.nonzero(wanted)
    score = scores[row, column]
    order = np.lexsort((column, -score, row))
    return row[order], column[order], score[order]


def first_positives(scores: np.ndarray, wanted: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """The first ``most`` wanted cells of each row, as ``cells_in_order`` gives them."""
    if scores.shape[1] > most:
        last = np.partition(np.where(wanted, scores, -np.inf), -most, axis=1)[:, -most]
        wanted = wanted & (scores >= last[:, None])
    row, column, score = cells_in_order(scores, wanted)
    first = first_per_row(row, most)
    return row[first], column[first], score[first]


def first_negatives(scores: np.ndarray, wanted: np.ndarray, windows: np.ndarray, most: int, share: tuple[int, int]) -> tuple[np.ndarray, ...]:
    """The wanted cells that are among the first ``most`` of any window of their row.

    ``windows`` holds the positive scores of each row, NaN where there are fewer.
    """
    # The window of a score below 0 is empty: its lower end lies above the upper one.
    lowest = np.where(windows >= 0, windows, np.inf).min(axis=1)
    row, column, score = cells_in_order(scores, wanted & (100 * scores >= share[0] * lowest[:, None]))
    found = np.zeros(len(row), bool)
    for positive in windows.T:
        own = positive[row]
        inside = np.flatnonzero((share[0] * own <= 100 * score) & (100 * score <= share[1] * own))
        found[inside[first_per_row(row[inside], most)]] = True
    return row[found], column[found], score[found]


def negatives_of_windows(partners: Iterator[tuple], negatives: int, share: tuple[int, int]) -> Iterator[tuple]:
    """Anchor, positive, rank, negative and both scores, from partners in sorted order.

    ``partners`` are tuples of anchor, falling score, whether negative, and id. A
    window is closed as soon as it is full or the scores have passed it.
    """
    anchor, windows = None, []
    for own, falling, negative, partner in partners:
        if own != anchor:
            anchor, windows = own, []
        score = -falling
        if not negative:
            windows.append([partner, score, 0])
            continue
        for window in windows:
            positive, high, _ = window
            if share[0] * high <= 100 * score <= share[1] * high:
                window[2] += 1
                yield anchor, positive, window[2], partner, high, score
        windows = [w for w in windows if w[2] < negatives and share[0] * w[1] <= 100 * score]


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    share: tuple[int, int] = (50, 95),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """The first negatives of each anchor and positive partner, one row each.

    ``anchors`` is a condition on the rows of ``vectors``. A pair's score is the
    inner product of its vectors in whole multiples of 1/256. Higher scores come
    first, then smaller ids. An anchor's positives are its first ``positives``
    other rows of the same label. Their negatives are the first ``negatives``
    rows of other labels whose score is from ``share[0]`` to ``share[1]`` per
    cent of the positive's, 100 at most.

    Rows take no part if the id, label or vector is null or a component is null
    or not finite. Labels are whole numbers. Of rows with one id, that with the
    smallest label and vector counts. Vectors of different lengths never pair.
    Scores above 2**53 are rounded. An anchor without positives, or an empty
    table, gives no row. Other columns are ignored.
    """
    if share[1] > 100:
        raise ValueError("negatives cannot score higher than their positive")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(label_column).cast("long").alias("label"),
        F.col(vector_column).alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"),
    ).filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    distinct = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    rows = stored(distinct.withColumn("dims", F.size("vector")), "labelled-vectors")
    number = np.dtype("<f4" if rows.schema["vector"].dataType.simpleString() == "array<float>" else "<f8")

    def pack(group: pd.DataFrame) -> list:
        group = group.sort_values("id")
        vectors = np.stack(group["vector"].to_numpy()).astype(number)
        return [group["id"].to_numpy("<i8").tobytes(), group["label"].to_numpy("<i8").tobytes(), vectors.tobytes()]

    def block(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([[*key, *pack(group)]], columns=["dims", "part", "ids", "labels", "vectors"])

    def anchor_block(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        windows = np.full((len(group), positives), np.nan)
        for i, scores in enumerate(group.sort_values("id")["scores"]):
            windows[i, : len(scores)] = scores
        return pd.DataFrame([[key[0], *pack(group), windows.tobytes()]], columns=["dims", "a_ids", "a_labels", "a_vectors", "windows"])

    def in_parts(df: DataFrame, size: int) -> tuple[DataFrame, int]:
        parts = -(-df.count() // size) or 1
        return df.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts))), parts

    packed = "ids binary, labels binary, vectors binary"
    dealt, parts = in_parts(rows, BLOCK_ROWS)
    blocks = stored(dealt.groupBy("dims", "part").applyInPandas(block, f"dims int, part long, {packed}"), "vector-blocks")

    def partners(anchor_rows: DataFrame, negative: bool) -> DataFrame:
        """What every block passes on for the anchors: positives, or negatives within windows of their scores."""

        def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for a_ids, a_labels, a_vectors, windows, ids, labels, vectors in batch.itertuples(index=False, name=None):
                    a_ids, a_labels, ids, labels = (np.frombuffer(x, "<i8") for x in (a_ids, a_labels, ids, labels))
                    windows = np.frombuffer(windows).reshape(len(a_ids), -1)
                    left, right = whole_vectors(a_vectors, number, len(a_ids)), whole_vectors(vectors, number, len(ids))
                    for at in range(0, len(a_ids), 256):
                        own = slice(at, at + 256)
                        scores = (left[own] @ right.T).astype(np.float64)
                        same = a_labels[own, None] == labels
                        if negative:
                            row, column, score = first_negatives(scores, ~same, windows[own], negatives, share)
                        else:
                            row, column, score = first_positives(scores, same & (a_ids[own, None] != ids), positives)
                        falling = np.clip(-score, -(2.0**62), 2.0**62).astype(np.int64)
                        yield pd.DataFrame({"anchor": a_ids[own][row], "falling": falling, "negative": negative, "partner": ids[column]})

        chunks, _ = in_parts(anchor_rows, ANCHOR_ROWS)
        chunks = chunks.groupBy("dims", "part").applyInPandas(
            anchor_block, "dims int, a_ids binary, a_labels binary, a_vectors binary, windows binary"
        )
        met = chunks.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
        columns = ["a_ids", "a_labels", "a_vectors", "windows", "ids", "labels", "vectors"]
        # Spark takes the repeated anchors for as small as one copy of them, and would broadcast them all.
        return met.join(blocks.hint("merge"), ["dims", "part"]).select(columns).mapInPandas(
            compare, "anchor long, falling long, negative boolean, partner long"
        )

    anchor_rows = rows.filter("anchor").select("id", "dims", "label", "vector")
    per_anchor = Window.partitionBy("anchor").orderBy("falling", "partner")
    found = partners(anchor_rows.withColumn("scores", F.array().cast("array<long>")), negative=False)
    first = stored(found.withColumn("place", F.row_number().over(per_anchor)).filter(F.col("place") <= positives).drop("place"), "positives")
    scores = first.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(-F.col("falling")).alias("scores"))
    candidates = first.unionByName(partners(anchor_rows.join(scores, "id"), negative=True))
    # The shuffle of repartitionAndSortWithinPartitions: anchors are dealt, their partners arrive sorted.
    arriving = candidates.repartition("anchor").sortWithinPartitions("anchor", "falling", "negative", "partner")
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(*(batch[c].tolist() for c in batch), strict=True))
        part = []
        for row in negatives_of_windows(rows, negatives, share):
            part.append(row)
            if len(part) == 10_000:
                yield pd.DataFrame(part, columns=names)
                part = []
        yield pd.DataFrame(part, columns=names)

    return arriving.mapInPandas(
        stream, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    )
