"""Best-fit packing of tokenised documents into sequences of fixed length.

The plan is made from the histogram of piece lengths, which has at most as many
rows as a sequence has tokens, however large the corpus is. Best-fit decreasing
runs over counts: all pieces of one length go, together, to the sequences whose
free space fits them most closely. The plan says which ranks within a length go
to which sequences, and each piece finds its place by its own rank.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clvforge.llm.common import as_text, stored
from clvforge.llm.tokens import byte_level_ids

#: Pieces of one length that one task ranks.
RANKED_TOGETHER = 50_000
PLAN_COLUMNS = ["length", "first_rank", "per_sequence", "first_sequence", "offset"]


def plan_slots(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Places for ``counts[length]`` pieces of each length, by best fit, longest first.

    In a row, ranks from ``first_rank`` fill sequences from ``first_sequence``
    one after another with ``per_sequence`` pieces each, from ``offset`` on.
    """
    if any(not 0 < n <= capacity for n in counts):
        raise ValueError("a piece must have between one token and the capacity")
    open_: dict[int, list[tuple[int, int]]] = {}  # free space: runs of (first sequence, number)
    sizes: list[int] = []  # the free spaces that have runs, sorted
    plan, sequences = [], 0

    def put(free: int, first: int, number: int) -> None:
        if free and number:
            if free not in open_:
                sizes.insert(int(np.searchsorted(sizes, free)), free)
                open_[free] = []
            heapq.heappush(open_[free], (first, number))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = int(np.searchsorted(sizes, length))
            if at < len(sizes):
                free = sizes[at]
                first, number = heapq.heappop(open_[free])
                if not open_[free]:
                    del open_[free]
                    sizes.pop(at)
            else:
                each = capacity // length
                free, first, number = capacity, sequences, -(-left // each)
                sequences += number
            each = free // length
            used = min(number, -(-left // each))
            placed = min(left, used * each)
            plan.append((length, rank, each, first, capacity - free))
            partly = placed % each
            put(free - each * length, first, used - bool(partly))
            if partly:
                put(free - partly * length, first + used - 1, 1)
            put(free, first + used, number - used)
            rank += placed
            left -= placed
    return pd.DataFrame(plan, columns=PLAN_COLUMNS, dtype="int64")


def cut_pieces(
    docs: DataFrame, vocabulary_path: str, end_id: int, capacity: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Pieces of every document: doc_id, piece, start, length, ids_crc32.

    A document is its ids and then ``end_id``; a null text counts as empty.
    Only documents longer than ``capacity`` are cut. The first piece takes what
    full pieces leave over.
    """

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = byte_level_ids(vocabulary_path)
        for part in parts:
            rows = []
            for doc_id, text in zip(part["doc_id"].tolist(), part["text"].tolist(), strict=True):
                ids = np.append(encoder.encode(text), np.uint32(end_id)).astype("<u4")
                start, end = 0, (len(ids) - 1) % capacity + 1
                for piece in range(-(-len(ids) // capacity)):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    start, end = end, end + capacity
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(as_text(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    pieces = rows.mapInPandas(cut, "doc_id string, piece int, start long, length long, ids_crc32 long")
    return pieces.withColumn("doc_id", F.col("doc_id").cast("long"))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``; other columns stay.

    ``pieces`` needs doc_id, piece and length and is read several times, so it
    should be a stored table. Pieces that are equal in all three may swap places.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most capacity rows
    plan = plan_slots(counts, capacity)
    plan = plan.sort_values(["length", "first_rank"], ignore_index=True)
    plan_key = (plan["length"].to_numpy() << 44) + plan["first_rank"].to_numpy()

    # A common length is ranked in several groups; each group starts after the ones before it.
    groups = -(-max(counts.values(), default=1) // RANKED_TOGETHER)
    grouped = pieces.withColumn("rank_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int"))
    before = Window.partitionBy("length").orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = grouped.groupBy("length", "rank_group").count().select(
        "length", "rank_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("group_first")
    )
    within = Window.partitionBy("length", "rank_group").orderBy("doc_id", "piece")
    ranked = (
        grouped.withColumn("rank", F.row_number().over(within) - 1)
        .join(firsts, ["length", "rank_group"])
        .withColumn("rank", F.col("rank") + F.col("group_first"))
        .select(*pieces.columns, "rank")
    )

    def place(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            length, rank = part["length"].to_numpy(), part.pop("rank").to_numpy()
            slot = plan.iloc[np.searchsorted(plan_key, (length << 44) + rank, side="right") - 1]
            after, each = rank - slot["first_rank"].to_numpy(), slot["per_sequence"].to_numpy()
            part["sequence_id"] = slot["first_sequence"].to_numpy() + after // each
            part["offset"] = slot["offset"].to_numpy() + after % each * length
            yield part

    ranked = ranked.withColumn("doc_id", as_text("doc_id"))
    fields = [f for f in ranked.schema.fields if f.name != "rank"]
    schema = T.StructType([*fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return ranked.mapInPandas(place, schema).withColumn("doc_id", F.col("doc_id").cast(pieces.schema["doc_id"].dataType))


def pack_documents(docs: DataFrame, vocabulary_path: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Encode, cut and pack every whole text of ``docs`` (doc_id, text).

    Each row is packed, also those with a null or repeated id. An empty table gives an empty table.
    """
    return pack(stored(cut_pieces(docs, vocabulary_path, end_id, capacity), "pieces"), capacity)
