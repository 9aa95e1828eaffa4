"""Removal of passages that occur earlier in the corpus, by suffix arrays.

A passage is any string of ``LENGTH`` bytes. Its key is the smallest hash of
the short strings in it, so equal passages have equal keys wherever they stand,
and neighbouring passages mostly share one. Passages whose key occurs once in
the corpus cannot repeat; a bit table of the other keys tells which to look at.
Those are sent, as runs of text with one key, to shards by their key. Where the
key comes from a common phrase, a second short string outside the phrase takes
its place, so that the many texts around the phrase go to many shards. A key so
common that this may still crowd a shard is divided by document as well.

In each shard a suffix array is built by doubling, after Larsson and Sadakane:
only suffixes that are still tied are sorted again. Common prefixes of
neighbours in it, found by Kasai's inequality, show which passages are equal,
and all but the earliest are removed. Passages with a divided key may have
equals in other shards: each shard passes on its sorted list of them, and the
lists are merged by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvforge.llm.common import stored, with_clear_ids

LENGTH = 100
#: Bytes of the short strings whose hashes give the key.
GRAM = 32
#: Texts are hashed in batches of about so many bytes, which fit in a core's cache.
BATCH = 1 << 16
#: Text that one shard sorts, about.
SHARD_BYTES = 3 << 20
SHARDS_PER_TASK = 12
#: A key that stands more often than this, and than a millionth of all keys, is common.
COMMON = 1000
MAX_COMMON = 1_000_000
#: At most 64 MB of bit table. On a larger corpus it lets more text through than needed, but loses none.
MAX_BITS = 1 << 29
BITMAP_BITS = 1 << 15
#: Common prefixes are measured at every so many places; most others follow from them.
STEP = 32
#: Bytes that a passage takes in the lists that shards exchange, with its place.
LISTED = LENGTH + 16
SPANS = "doc_id long, start long, end long"


def _eight(raw: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """The eight bytes from each place on, as one integer."""
    return np.ndarray(len(raw) - 7, dtype, raw, strides=(1,)).astype(dtype[1:])


def _sliding(pick: np.ufunc, values: np.ndarray) -> np.ndarray:
    """The least or greatest of all short strings' values within each passage."""
    width, span = 1, LENGTH - GRAM + 1
    while width * 2 <= span:
        values = pick(values[:-width], values[width:])
        width *= 2
    rest = span - width
    return pick(values[: len(values) - rest], values[rest:])


def gram_hashes(raw: np.ndarray) -> np.ndarray:
    """The hash of the short string that starts at each place."""
    words = _eight(raw)
    n = len(raw) - GRAM + 1
    hashed = words[:n] * np.uint64(0x9E3779B97F4A7C15)
    for i, factor in ((8, 0xC2B2AE3D27D4EB4F), (16, 0x165667B19E3779F9), (24, 0xD6E8FEB86659FD93)):
        hashed += words[i : i + n] * np.uint64(factor)
        hashed ^= hashed >> np.uint64(29)
    hashed *= np.uint64(0xFF51AFD7ED558CCD)
    hashed ^= hashed >> np.uint64(32)
    return hashed


def runs(texts: list[bytes]) -> Iterator[tuple[np.ndarray | bytes, ...]]:
    """Runs of passages with one key, in batches of texts.

    Gives the keys, which text each run is in, where its first passage starts
    and its last one ends in ``joined``, and ``joined`` itself; where each text
    starts in it; and the hash of every short string in it.
    """
    batch, size, first = [], 0, 0
    for i, text in enumerate([*texts, None]):
        if text is None or batch and size + len(text) > BATCH:
            joined = b"".join(batch)
            if len(joined) >= LENGTH:
                lengths = np.fromiter(map(len, batch), np.int64, len(batch))
                begins = np.concatenate([[0], np.cumsum(lengths)[:-1]])
                hashed = gram_hashes(np.frombuffer(joined, np.uint8))
                keys = _sliding(np.minimum, hashed)
                cut = np.zeros(len(keys) + 1, bool)
                cut[1:-1] = keys[1:] != keys[:-1]
                cut[begins[begins < len(keys)]] = True
                # Passages that would reach into the next text are no passages.
                past = np.maximum(begins + lengths - LENGTH + 1, begins)
                cut[past[past < len(keys)]] = True
                starts = np.flatnonzero(cut[:-1])
                ends = np.append(starts[1:], len(keys)) + LENGTH - 1
                owner = np.searchsorted(begins, starts, side="right") - 1
                whole = ends <= (begins + lengths)[owner]
                yield keys[starts[whole]], owner[whole] + first, starts[whole], ends[whole], joined, begins, hashed
            batch, size, first = [], 0, i
        if text is not None:
            batch.append(text)
            size += len(text)


def key_places(keys, owner, starts, ends, joined, begins, hashed) -> np.ndarray:
    """The key at every place where it stands, so that a key within one run twice counts twice."""
    own = np.zeros(len(hashed) - LENGTH + GRAM, np.uint64)
    for key, a, b in zip(keys, starts.tolist(), (ends - LENGTH + 1).tolist(), strict=True):
        own[a:b] = key
    edge = np.zeros(LENGTH - GRAM, np.uint64)
    greatest = _sliding(np.maximum, np.concatenate([edge, own, edge]))
    return hashed[hashed == greatest]


def divide_run(key: int, start: int, end: int, hashed: np.ndarray) -> list[tuple[int, int, int]]:
    """Split a run with a common key by the smallest hash that does not overlap the key's short string."""
    span = LENGTH - GRAM + 1
    n = end - start - LENGTH + 1
    own = hashed[start : end - GRAM + 1]
    places = np.flatnonzero(own == key)
    at = places[np.searchsorted(places, np.arange(n))] - np.arange(n)  # the first in each passage
    near = np.abs(np.arange(span)[None] - at[:, None]) < GRAM
    second = np.where(near, np.uint64(0xFFFFFFFFFFFFFFFF), np.lib.stride_tricks.sliding_window_view(own, span)).min(axis=1)
    cuts = np.flatnonzero(np.concatenate([[True], second[1:] != second[:-1]]))
    ends = np.append(cuts[1:], n) + LENGTH - 1
    return [(int(second[a]), start + a, start + b) for a, b in zip(cuts.tolist(), ends.tolist(), strict=True)]


def _repeated_keys(docs: DataFrame, bits: int) -> tuple[np.ndarray, int, np.ndarray, np.ndarray]:
    """A bit table of the keys that occur more than once, how often they do in all, and the common ones with their numbers."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [key_places(*batch) for batch in runs([(t or "").encode() for t in part["text"]])]
            if found:
                keys, n = np.unique(np.concatenate(found), return_counts=True)
                yield pd.DataFrame({"key": keys.view(np.int64), "n": n})

    place = F.pmod("key", F.lit(bits))
    repeated = docs.select("text").mapInPandas(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    repeated = stored(repeated.filter("n > 1"), "repeated-keys")
    maps = repeated.groupBy((place / BITMAP_BITS).cast("int").alias("at")).agg(
        F.bitmap_construct_agg(place % BITMAP_BITS).alias("bits"), F.sum("n").alias("runs")
    )
    table, total = np.zeros((bits // BITMAP_BITS, BITMAP_BITS // 8), np.uint8), 0
    for row in maps.toLocalIterator():  # bits / BITMAP_BITS rows
        table[row["at"]] = np.frombuffer(row["bits"], np.uint8)
        total += row["runs"]
    common = repeated.filter(F.col("n") > max(COMMON, total // MAX_COMMON)).toPandas()
    keys = common["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return table.reshape(-1), total, keys[order], common["n"].to_numpy(np.int64)[order]


def suffix_ranks(raw: np.ndarray) -> np.ndarray:
    """The rank of the suffix that starts at each place."""
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    first = _eight(padded, ">u8")[: len(raw)]
    order = np.argsort(first, kind="stable")
    ranks = _ranks(first[order], order)
    depth = 8
    tied = np.arange(len(raw))
    while True:
        # Only suffixes that share their rank with another are sorted again.
        tied = tied[np.bincount(ranks[tied], minlength=len(ranks))[ranks[tied]] > 1]
        if not len(tied):
            return ranks
        # A suffix that ends here comes before those that go on, and the shorter of two first.
        left = len(raw) - tied
        after = np.where(left > depth, ranks[np.minimum(tied + depth, len(raw) - 1)] + depth + 1, left)
        pair = ranks[tied] * np.int64(len(raw) + depth + 1) + after
        order = np.argsort(pair, kind="stable")
        fresh, pair = tied[order], pair[order]
        starts = np.flatnonzero(np.concatenate([[True], pair[1:] != pair[:-1]]))
        # Ranks within a tied group go up from the group's own, which leaves all others as they are.
        group = ranks[fresh]
        group_start = np.maximum.accumulate(np.where(np.concatenate([[True], group[1:] != group[:-1]]), np.arange(len(fresh)), 0))
        ranks[fresh] = group + np.repeat(starts, np.diff(np.append(starts, len(fresh)))) - group_start
        depth *= 2


def _extend(words: np.ndarray, a: np.ndarray, b: np.ndarray, known: np.ndarray, size: int) -> np.ndarray:
    """How many bytes, up to ``LENGTH``, the suffixes at ``a`` and ``b`` share, if they share ``known``."""
    shared, limit = known.copy(), np.minimum(LENGTH, size - np.maximum(a, b))
    going = np.flatnonzero(shared < limit)
    while len(going):
        at = shared[going]
        differ = words[a[going] + at] ^ words[b[going] + at]
        lowest = differ & (~differ + np.uint64(1))
        shared[going] += np.where(differ == 0, 8, np.bitwise_count(lowest - np.uint64(1)) >> 3)
        going = going[(differ == 0) & (shared[going] < limit[going])]
    return np.minimum(shared, limit)


def equal_passages(raw: np.ndarray) -> np.ndarray:
    """A number for the passage at each place; equal passages have equal numbers, which go up in sorted order.

    By Kasai's inequality a suffix shares at most one byte more with the one
    sorted before it than the next suffix of the text does with its own. So only
    places shortly before a long common prefix are compared one by one.
    """
    size = len(raw)
    ranks = suffix_ranks(raw)
    order = np.empty(size, np.int64)
    order[ranks] = np.arange(size)
    before = order[np.maximum(ranks - 1, 0)]  # the first in order has none, and is compared with nothing below
    words = _eight(np.concatenate([raw, np.zeros(LENGTH + 8, np.uint8)]))
    samples = np.arange(0, size, STEP)
    shared = _extend(words, samples, before[samples], np.zeros(len(samples), np.int64), size)
    shared[ranks[samples] == 0] = 0
    places = np.arange(size - LENGTH + 1)
    following = -(-places // STEP)
    most = np.append(shared, LENGTH)[following] + following * STEP - places
    places = places[(most >= LENGTH) & (ranks[places] > 0)]
    least = np.maximum(shared[places // STEP] - places % STEP, 0)
    same = np.zeros(size, bool)
    same[places] = _extend(words, places, before[places], least, size) == LENGTH
    return np.cumsum(~same[order])[ranks][: size - LENGTH + 1]


def _ranks(keys: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place the number of smaller keys."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.repeat(starts, np.diff(np.append(starts, len(keys))))
    return ranks


def _spans_of(found: np.ndarray, row: np.ndarray, start: np.ndarray, ids: np.ndarray) -> pd.DataFrame:
    """Spans of the passages ``found``, those that follow each other in one row as one span."""
    if not len(found):
        return pd.DataFrame({"doc_id": [], "start": [], "end": []}, dtype=np.int64)
    cut = np.flatnonzero((np.diff(found) > 1) | (np.diff(row[found]) > 0)) + 1
    a, b = found[np.append(0, cut)], found[np.append(cut - 1, len(found) - 1)]
    return pd.DataFrame({"doc_id": ids[row[a]], "start": start[a], "end": start[b] + LENGTH})


def later_passages(rows: pd.DataFrame, lists: int) -> pd.DataFrame:
    """Spans of one shard whose passages occur earlier in it; rows without text are such spans already.

    The first of every passage with a divided key goes into one of ``lists``
    sorted lists, chosen by its content.
    """
    known, rows = rows[rows["run"].isna()], rows[rows["run"].notna()].sort_values(["doc_id", "start"])
    again = rows.duplicated("run")  # equal runs are sorted once
    found = [known[["doc_id", "start", "end"]], rows.loc[again, ["doc_id", "start", "end"]]]
    rows = rows[~again]
    if len(rows):
        lengths = rows["run"].map(len).to_numpy()
        begins = np.cumsum(lengths) - lengths
        raw = np.frombuffer(b"".join(rows["run"]), np.uint8)
        count = lengths - LENGTH + 1
        places = np.repeat(begins - np.cumsum(count) + count, count) + np.arange(count.sum())
        own = equal_passages(raw)[places]
        order = np.argsort(own, kind="stable")  # earlier passages first, as the rows are sorted
        repeats = np.zeros(len(own), bool)
        repeats[order[1:]] = own[order[1:]] == own[order[:-1]]
        row = np.repeat(np.arange(len(rows)), count)
        ids, start = rows["doc_id"].to_numpy(), places + (rows["start"].to_numpy() - begins)[row]
        found.append(_spans_of(np.flatnonzero(repeats), row, start, ids))
        listed = order[~repeats[order] & rows["divided"].to_numpy(bool)[row[order]]]
        if len(listed):
            found.append(_sorted_lists(raw, places[listed], ids[row[listed]], start[listed], lists))
    return pd.concat(found, ignore_index=True).reindex(columns=["doc_id", "start", "end", "list", "passages", "places"])


def _sorted_lists(raw: np.ndarray, at: np.ndarray, ids: np.ndarray, start: np.ndarray, lists: int) -> pd.DataFrame:
    """Passages in sorted order, divided into lists by hashes of their short strings."""
    hashed, mixed = gram_hashes(raw), np.zeros(len(at), np.uint64)
    for offset in (0, (LENGTH - GRAM) // 2, LENGTH - GRAM):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashed[at + offset]
    chosen = ((mixed >> np.uint64(20)) % np.uint64(lists)).astype(np.int64)
    order = np.argsort(chosen, kind="stable")
    windows = np.lib.stride_tricks.sliding_window_view(raw, LENGTH)
    rows = []
    for part in np.split(order, np.flatnonzero(np.diff(chosen[order])) + 1):
        rows.append((int(chosen[part[0]]), windows[at[part]].tobytes(), np.stack([ids[part], start[part]], axis=1).tobytes()))
    # Zeros, since missing numbers would turn the ids beside them into floats.
    return pd.DataFrame(rows, columns=["list", "passages", "places"]).assign(doc_id=0, start=0, end=0)


def _merge(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray]) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """Two sorted lists as one, and the places of passages that the other list has earlier."""
    (texts, places), (others, other_places) = one, two
    at = np.searchsorted(texts, others)
    both = texts[np.minimum(at, len(texts) - 1)] == others
    mine, theirs = places[at[both]], other_places[both]
    earlier = (theirs[:, 0] < mine[:, 0]) | (theirs[:, 0] == mine[:, 0]) & (theirs[:, 1] < mine[:, 1])
    places = places.copy()
    places[at[both]] = np.where(earlier[:, None], theirs, mine)
    merged = np.insert(texts, at[~both], others[~both]), np.insert(places, at[~both], other_places[~both], axis=0)
    return merged, np.where(earlier[:, None], mine, theirs)


def merge_lists(rows: pd.DataFrame) -> pd.DataFrame:
    """Spans of the passages that another shard has earlier, from the lists of all shards with one number."""
    lists = [
        (np.frombuffer(texts, f"S{LENGTH}"), np.frombuffer(places, np.int64).reshape(-1, 2))
        for texts, places in zip(rows["passages"], rows["places"], strict=True)
    ]
    later = [np.empty((0, 2), np.int64)]
    while len(lists) > 1:
        merged = [_merge(*pair) for pair in zip(lists[::2], lists[1::2], strict=False)]
        later += [places for _, places in merged]
        lists = [pair for pair, _ in merged] + lists[len(lists) - len(lists) % 2 :]
    later = np.concatenate(later)
    later = later[np.lexsort((later[:, 1], later[:, 0]))]
    row = np.cumsum(np.concatenate([[0], (np.diff(later[:, 0]) != 0) | (np.diff(later[:, 1]) != 1)]))[: len(later)]
    return _spans_of(np.arange(len(later)), row, later[:, 1], later[np.searchsorted(row, np.arange(row[-1] + 1 if len(row) else 0)), 0])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans doc_id, start, end (bytes) of ``docs`` (doc_id, text) that earlier passages cover; they may overlap."""
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    bits = min(MAX_BITS, max(BITMAP_BITS, 1 << int(size // 4).bit_length()))
    table, total, common, times = _repeated_keys(docs, bits)
    shards = max(1, -(-total * (LENGTH + 40) // SHARD_BYTES))
    parts_of = -(-times * (LENGTH + 40) // SHARD_BYTES)
    lists = max(1, int(times[parts_of > 1].sum()) * LENGTH * LISTED // (8 * SHARD_BYTES))
    shared = docs.sparkSession.sparkContext.broadcast((table, common, parts_of))

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, common, parts_of = shared.value
        divided = dict(zip(common.tolist(), parts_of.tolist(), strict=True))
        for part in parts:
            part = part.sort_values("doc_id")
            ids, seen, rows = part["doc_id"].to_numpy(), set(), []
            for keys, owner, starts, ends, joined, begins, hashed in runs([(t or "").encode() for t in part["text"]]):
                bit = keys.view(np.int64) % bits
                hit = np.flatnonzero(table[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
                base = begins[owner[hit] - owner[0] + np.searchsorted(begins, starts[0], side="right") - 1] if len(hit) else hit
                for key, doc, a, b, at in zip(
                    keys[hit].tolist(), ids[owner[hit]].tolist(), starts[hit].tolist(), ends[hit].tolist(), base.tolist(), strict=True
                ):
                    pieces = divided.get(key, 0)
                    for part_key, c, d in divide_run(key, a, b, hashed) if pieces else [(key, a, b)]:
                        text = joined[c:d]
                        if text in seen:  # an equal run stands earlier in this batch
                            rows.append((doc % shards, doc, c - at, d - at, None, False))
                        else:
                            seen.add(text)
                            shard = (part_key + doc % pieces if pieces > 1 else part_key) % shards
                            rows.append((shard, doc, c - at, d - at, text, pieces > 1))
            yield pd.DataFrame(rows, columns=["shard", "doc_id", "start", "end", "run", "divided"])

    found = docs.mapInPandas(run, f"shard long, {SPANS}, run binary, divided boolean")
    found = found.repartition(-(-shards // SHARDS_PER_TASK), "shard").groupBy("shard")
    schema = f"{SPANS}, list long, passages binary, places binary"
    found = stored(found.applyInPandas(lambda rows: later_passages(rows, lists), schema), "shard-spans")
    across = found.filter("list IS NOT NULL").groupBy("list").applyInPandas(merge_lists, SPANS)
    return found.filter("list IS NULL").select("doc_id", "start", "end").unionByName(across)


def cut_spans(text: bytes, starts, ends) -> tuple[bytes, int]:
    """The text without the spans, and how many separate stretches they are."""
    kept, stretches, at, last = [], 0, 0, -1
    for a, b in sorted(zip(starts, ends, strict=True)):
        if a > last:
            stretches += 1
            kept.append(text[at:a])
        last = max(last, b)
        at = last
    kept.append(text[at:])
    return b"".join(kept), stretches


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept_text for every document.

    Every byte is removed that belongs to a passage which also starts earlier:
    in a document with a smaller id, or before it in the same one. Passages are
    judged on the texts as they come in. In ``kept_text``, characters that a cut
    splits are left out. A null text counts as empty. Rows with the same id, or
    without one, are documents of their own; those without come last. An empty
    table gives an empty table.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return with_clear_ids(rows, _cut_rows)


def _cut_rows(rows: DataFrame) -> DataFrame:
    spans = repeated_spans(rows).groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = []
            for text, starts, ends in zip(part["text"], part["starts"], part["ends"], strict=True):
                raw = (text or "").encode()
                kept, n = (raw, 0) if starts is None else cut_spans(raw, starts.tolist(), ends.tolist())
                whole = kept.decode("utf-8", "ignore")
                found.append((len(raw), len(raw) - len(kept), n, hashlib.sha256(kept).hexdigest(), whole))
            found = pd.DataFrame(found, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])
            found.insert(0, "doc_id", part["doc_id"].to_numpy())
            yield found

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"
    return rows.join(spans, "doc_id", "left").mapInPandas(run, schema)
