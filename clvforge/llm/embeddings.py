"""Near-duplicate vectors: spherical k-means cells, and cosine products between them.

Each vector belongs to the cell of its nearest centroid, and cells are stored as
blocks of bounded size, so a crowded cell becomes many blocks. Two blocks are
compared unless the planes between their cells rule out every link: a vector
that is farther from the plane than the angle of a link has no partner beyond
it. No link is lost by that. Where vectors have no clusters, little is ruled out
and the work grows with the square of their number. Exact copies are compared
once, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvforge.llm.common import stored
from clvforge.llm.links import components, join_labels

#: Centroids are fitted on about so many vectors; every vector is then assigned.
SAMPLE = 20_000
MAX_CELLS = 4096
#: Vectors that a cell has on average, as long as there are fewer than MAX_CELLS.
CELL_ROWS = 1024
#: Vectors in a block, about.
BLOCK_ROWS = 2048
#: Files of blocks; every pair of them is a task.
MAX_FILES = 256


def fit_centroids(vectors: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Unit centroids of unit vectors, started from vectors spread over the sample."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, min(cells, len(vectors))).astype(int)]
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 1e-12, sums / np.maximum(norms, 1e-12), centroids)
    return centroids


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    rows = np.stack(vectors).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", least: float = 0.9) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row, linked at cosine ``least`` or more.

    Vectors that are null, empty, zero or hold null or non-finite components
    link with nothing; so do vectors of different lengths. The smallest id of
    each group is kept. An empty table gives an empty table.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector"))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    distinct = stored(
        rows.filter(usable).groupBy("vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors"
    )
    sizes = [r[0] for r in distinct.select(F.size("vector")).distinct().collect()]
    found = [_compare(distinct.filter(F.size("vector") == n), least) for n in sizes]
    links = rows.sparkSession.createDataFrame([], "a long, b long, n long")
    for part in found:
        links = links.unionByName(part)
    links = stored(links, "vector-links")
    counts = links.groupBy("a").agg(F.sum("n").alias("n"))
    groups = components(links.filter("a != b").select("a", "b"))
    by_vector = (
        distinct.join(counts, distinct["id"] == counts["a"], "left")
        .join(groups, distinct["id"] == groups["node"], "left")
        .select("vector", F.coalesce("component", "id").alias("component"), (F.col("n") - 1).alias("n_links"))
    )
    key = F.when(usable, F.col("vector"))
    return (
        rows.select("vec_id", key.alias("vector"))
        .join(by_vector, "vector", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def may_link(vectors: np.ndarray, own: np.ndarray, others: np.ndarray, least: float) -> np.ndarray:
    """Whether each unit vector of the cell ``own`` can have a link into the cells of the centroids ``others``."""
    sine = np.sqrt(1 - least**2) if least > 0 else 1.0
    beyond = (vectors @ own)[:, None] - vectors @ others.T
    return beyond <= sine * np.linalg.norm(others - own, axis=1) + 1e-9  # more than products are rounded by


def near_in_blocks(left: tuple, right: tuple | None, least: float) -> pd.DataFrame:
    """Links between two blocks of ids, copies and unit vectors, or within one: a, b and n as in ``_compare``."""
    ids, copies, vectors = left
    other_ids, other_copies, others = right or left
    count, other_count = np.zeros(len(ids), np.int64), np.zeros(len(other_ids), np.int64)
    joined = np.concatenate([ids, other_ids]) if right else ids
    labels, shift = np.arange(len(joined)), len(ids) if right else 0
    for at in range(0, len(ids), 256):
        near = vectors[at : at + 256] @ others.T >= least
        if right is None:  # a vector is near itself, whatever rounding says
            near[np.arange(len(near)), np.arange(at, at + len(near))] = True
        a, b = np.nonzero(near)
        if len(a):
            count += np.bincount(a + at, other_copies[b], len(ids)).astype(np.int64)
            other_count += np.bincount(b, copies[a + at], len(other_ids)).astype(np.int64)
            labels = join_labels(labels, a + at, b + shift)
    apart = labels != np.arange(len(joined))
    counts = np.concatenate([count, other_count]) if right else count
    linked = counts > 0
    a = np.concatenate([joined[linked], joined[apart]])
    b = np.concatenate([joined[linked], joined[labels[apart]]])
    return pd.DataFrame({"a": a, "b": b, "n": np.concatenate([counts[linked], np.zeros(apart.sum(), np.int64)])})


def _compare(distinct: DataFrame, least: float) -> DataFrame:
    """Links a, b that join near vectors, and per vector, with a = b, the rows n that it is near to."""
    total = distinct.count()
    # About SAMPLE rows by a hash of their id, so that no task sends more than its share.
    chosen = F.pmod(F.xxhash64("id"), F.lit(max(total, 1))) < SAMPLE
    sample = distinct.filter(chosen).select("vector").toPandas()
    cells = int(np.clip(total // CELL_ROWS, 1, MAX_CELLS))
    centroids = fit_centroids(unit_vectors(sample["vector"].to_numpy()), cells)
    vector = distinct.schema["vector"].dataType.simpleString()
    number = np.dtype("<f4" if vector == "array<float>" else "<f8")

    def assign(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for at in range(0, len(part), 2048):
                rows = part.iloc[at : at + 2048]
                own = (unit_vectors(rows["vector"].to_numpy()) @ centroids.T).argmax(axis=1)
                yield rows.assign(cell=own.astype(np.int32))

    def block(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(rows["vector"].to_numpy()).astype(number)
        reached = may_link(unit_vectors(vectors), centroids[key[0]], centroids, least).any(axis=0)
        found = (*key, np.flatnonzero(reached), rows["id"].to_numpy("<i8").tobytes(), rows["copies"].to_numpy("<i8").tobytes())
        return pd.DataFrame([(*found, vectors.tobytes())], columns=["cell", "part", "reached", "ids", "copies", "vectors"])

    assigned = distinct.mapInPandas(assign, f"vector {vector}, id long, copies long, cell int")
    sizes = assigned.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("parts"))  # a row per cell
    dealt = assigned.join(F.broadcast(sizes), "cell").withColumn("part", F.pmod(F.xxhash64("id"), "parts")).drop("parts")
    files = int(np.clip(total // (2 * BLOCK_ROWS), 1, MAX_FILES))
    schema = "cell int, part long, reached array<int>, ids binary, copies binary, vectors binary"
    blocks = stored(dealt.repartition(files, "cell", "part").groupBy("cell", "part").applyInPandas(block, schema), "vector-blocks")

    def unpacked(cell: int, ids: bytes, copies: bytes, vectors: bytes, other: int) -> tuple:
        ids, copies = np.frombuffer(ids, "<i8"), np.frombuffer(copies, "<i8")
        vectors = unit_vectors(np.frombuffer(vectors, number).reshape(len(ids), -1))
        near = may_link(vectors, centroids[cell], centroids[[other]], least)[:, 0]
        return ids[near], copies[near], vectors[near]

    def compare(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for cell, ids, copies, vectors, same, cell_2, *others in part.itertuples(index=False, name=None):
                left = unpacked(cell, ids, copies, vectors, cell_2)
                yield near_in_blocks(left, None if same else unpacked(cell_2, *others, cell), least)

    left, right = blocks.alias("l"), blocks.alias("r")
    ordered = F.struct("l.cell", "l.part") <= F.struct("r.cell", "r.part")
    reached = F.array_contains("l.reached", F.col("r.cell")) & F.array_contains("r.reached", F.col("l.cell"))
    same = (F.col("l.cell") == F.col("r.cell")) & (F.col("l.part") == F.col("r.part"))
    columns = ["cell", "ids", "copies", "vectors"]
    pairs = left.join(right, ordered & reached).select(
        *[F.col(f"l.{c}") for c in columns], same.alias("same"), *[F.col(f"r.{c}").alias(f"{c}_2") for c in columns]
    )
    return pairs.mapInPandas(compare, "a long, b long, n long")
