"""Near-duplicate texts by SimHash and covering locality-sensitive hashing.

Every text gets a 64-bit fingerprint in which each bit is the majority of that
bit over the hashes of its word shingles. To find all fingerprints that differ
in at most r bits without comparing all, each is looked up in 2^(r+1) - 1
tables by a part of its bits. Bit i carries a vector over {0, 1}^(r+1), and
table v leaves out the bits whose vector is orthogonal to v, that is, compares
the others. Any r vectors leave some v orthogonal to them all, so two
fingerprints within the radius agree on every compared bit of some table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvforge.llm.common import as_text, stored
from clvforge.llm.links import components, join_labels

#: Buckets up to this size are compared by shifting sorted rows against themselves.
SMALL_BUCKET = 64
#: Larger ones are compared in blocks of so many fingerprints, or divided further first.
BLOCK = 2048


def fingerprint(text: str | None, words: int) -> int:
    """Majority bits over the XXH64 hashes of all word shingles; zero for a text without words."""
    import xxhash

    found = (text or "").encode().lower().split()  # on bytes: A-Z only, and ASCII white space
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found))) + np.arange(len(found))
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(found) - words + 1)
    last = ends[-1:] if len(found) < words else ends[words - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[:n].tolist(), last.tolist(), strict=True)], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 4096):
        bits = np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id and the 64 bits of its fingerprint as a signed integer, for every row."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = np.array([fingerprint(t, words) for t in part["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": part["doc_id"], "bits": found.view(np.int64)})

    rows = docs.select(as_text(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInPandas(run, "doc_id string, bits long").withColumn("doc_id", F.col("doc_id").cast("long"))


def covering_masks(radius: int, turn: int = 0) -> list[int]:
    """The bits that each table compares; ``turn`` deals the vectors out differently."""
    size = 1 << (radius + 1)
    order = np.random.default_rng(turn).permutation(64)
    vectors = 1 + order % (size - 1)
    return [sum(1 << i for i in range(64) if (int(vectors[i]) & v).bit_count() % 2) for v in range(1, size)]


def _near(bits: np.ndarray, left, right, radius: int) -> np.ndarray:
    return np.bitwise_count(bits[left] ^ bits[right]) <= radius


def link_bucket(bits: np.ndarray, radius: int, turn: int = 1) -> np.ndarray:
    """Labels of the groups that links within one bucket form; its fingerprints are distinct.

    A large bucket is divided again by the tables of another deal, which find
    every link too. Parts that stay large are compared block by block.
    """
    labels = np.arange(len(bits))
    if len(bits) > BLOCK and turn <= 3:
        for mask in covering_masks(radius, turn):
            keys = bits & np.uint64(mask)
            order = np.argsort(keys, kind="stable")
            cuts = np.flatnonzero(np.diff(keys[order])) + 1
            starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(bits)]])
            for a, b in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist(), strict=True):
                own = order[a:b]
                if (labels[own] != labels[own[0]]).any():
                    labels = join_labels(labels, own, own[link_bucket(bits[own], radius, turn + 1)])
        return labels
    for a in range(0, len(bits), BLOCK):
        for b in range(a, len(bits), BLOCK):
            near = np.bitwise_count(bits[a : a + BLOCK, None] ^ bits[None, b : b + BLOCK]) <= radius
            left, right = np.nonzero(near)
            labels = join_labels(labels, left + a, right + b)
    return labels


def link_sorted(keys: np.ndarray, bits: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links, as places, that join all fingerprints within the radius in each run of equal keys."""
    cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(keys)]])
    sizes = ends - starts
    left, right = [], []
    for a, b in zip(starts[sizes > SMALL_BUCKET].tolist(), ends[sizes > SMALL_BUCKET].tolist(), strict=True):
        left.append(np.arange(a, b))
        right.append(link_bucket(bits[a:b], radius) + a)
    room = np.repeat(np.where(sizes > SMALL_BUCKET, 0, ends), sizes)  # where the bucket of each row ends
    at = np.arange(len(keys))
    for shift in range(1, SMALL_BUCKET):
        at = at[at + shift < room[at]]
        if not len(at):
            break
        near = at[_near(bits, at, at + shift, radius)]
        left.append(near)
        right.append(near + shift)
    return np.concatenate(left or [at]), np.concatenate(right or [at])


def near_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links a, b that connect all rows of ``distinct`` (bits, doc_id) within the radius.

    A bucket gives only as many links as join its rows, not all its pairs.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(_signed(m)).alias("mask")) for i, m in enumerate(covering_masks(radius))])
    keyed = distinct.withColumn("t", F.explode(masks)).select(
        F.xxhash64("t.i", F.col("bits").bitwiseAND(F.col("t.mask"))).alias("key"), "bits", "doc_id"
    )

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for part in parts:
            rows = part if rest is None else pd.concat([rest, part], ignore_index=True)
            # The last bucket may go on in the next batch.
            end = int(np.searchsorted(rows["key"].to_numpy(), rows["key"].iloc[-1]))
            rest = rows.iloc[end:]
            if end:
                yield found(rows.iloc[:end])
        if rest is not None and len(rest):
            yield found(rest)

    def found(rows: pd.DataFrame) -> pd.DataFrame:
        left, right = link_sorted(rows["key"].to_numpy(), rows["bits"].to_numpy().view(np.uint64), radius)
        ids = rows["doc_id"].to_numpy()
        apart = ids[left] != ids[right]
        return pd.DataFrame({"a": ids[left[apart]], "b": ids[right[apart]]}).drop_duplicates()

    return keyed.repartition("key").sortWithinPartitions("key").mapInPandas(run, "a long, b long")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_duplicate_groups(
    docs: DataFrame, words: int = 4, radius: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest id reachable by links.

    Null and blank texts have the fingerprint zero and are linked like any
    other. Equal fingerprints are compared once. Rows without links are their
    own component. An empty table gives an empty table.
    """
    prints = stored(fingerprints(docs, words, id_column, text_column), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    groups = components(near_links(distinct, radius))
    reached = distinct.join(groups, distinct["doc_id"] == groups["node"], "left").select(
        "bits", F.coalesce("component", "doc_id").alias("component_id")
    )
    return prints.join(reached, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
