"""Encoding, token files and packing against the tokenizers library and a plain loop."""

import hashlib
import io
import os
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from clvforge.llm import bpe, frames, packing
from clvforge.llm.jobs import BYTE_VOCABULARY, WORD_VOCABULARY, vocabulary_path
from clvforge.llm.tokens import ByteLevelIds, WordMerges, WordVocabulary, word_ids

# Texts made up for the test: odd white space, accents, special tokens, control characters.
ODD = [
    None, "", " ", "  a  b ", "a\n b\n\n c  ", "\x1c!\x1c a\x1cb", "a <|endoftext|> b<|endoftext|>", "<|ENDOFTEXT|>",
    "été ́x", "ΑΣ ΣΑΣ.", "İx ﬁ", "don't you'll 'S 12 345 ...",
    "日本語 　全角", "nul\0x <|startoftext|>a\0", "\U0001f642\U0001f642 ½ ٣", "a" * 3000, "the same", "the same",
    "long words and text " * 4000,
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "clash", i) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, length long").repartition(3)


def library_ids(name, text):
    return Tokenizer.from_file(vocabulary_path(name)).encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_library(data_dir):
    real = pd.read_parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))["text"].tolist()
    words = WordVocabulary(vocabulary_path(WORD_VOCABULARY))
    merged, backtracked = WordMerges(words), bpe.BacktrackingMerges(words)
    byte_level = ByteLevelIds(vocabulary_path(BYTE_VOCABULARY))
    whole_words = Tokenizer.from_file(vocabulary_path(WORD_VOCABULARY))
    whole_bytes = Tokenizer.from_file(vocabulary_path(BYTE_VOCABULARY))
    for text in ODD[1:] + real:
        want = whole_words.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(merged.encode_pieces([text])[0], "<u4").tolist() == want
        assert np.frombuffer(backtracked.encode_pieces([text])[0], "<u4").tolist() == want
        assert byte_level.encode(text).tolist() == whole_bytes.encode(text, add_special_tokens=False).ids


def test_round_trip_digests(odd_docs):
    tokenizer = Tokenizer.from_file(vocabulary_path(WORD_VOCABULARY))
    got = {r["doc_id"]: r for r in bpe.round_trip_digests(odd_docs, vocabulary_path(WORD_VOCABULARY)).collect()}
    assert len(got) == len(ODD)
    for i, text in enumerate(ODD):
        ids = library_ids(WORD_VOCABULARY, text)
        assert got[i]["n_tokens"] == len(ids)
        assert got[i]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert got[i]["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


def word_encoder():
    path = vocabulary_path(WORD_VOCABULARY)
    return lambda: lambda texts: [np.frombuffer(b, "<u4") for b in word_ids(path).encode(texts)]


def test_token_files_hold_all_documents_in_order(odd_docs):
    manifest = frames.write_token_files(odd_docs, word_encoder(), id_bytes=2)
    got = frames.token_digests(manifest).orderBy("doc_id").toPandas()
    start = 0
    for i, text in enumerate(ODD):
        ids = library_ids(WORD_VOCABULARY, text)
        row = got.iloc[i]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (i, start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_token_files_of_an_empty_table(odd_docs):
    assert frames.token_digests(frames.write_token_files(odd_docs.limit(0), word_encoder())).count() == 0


def test_frames_are_independent_and_checked():
    file = io.BytesIO()
    writer = frames.FrameWriter(file, id_bytes=2, frame_bytes=64)
    docs = {i: np.arange(i * 7 % 50, dtype=np.uint32) for i in range(100)}
    for i, ids in docs.items():
        writer.add(i, ids)
    writer.finish()
    raw = bytearray(file.getvalue())
    assert [(i, ids.tolist()) for i, ids in frames.FrameReader(io.BytesIO(raw)).read([5, 90])] == [
        (5, docs[5].tolist()), (90, docs[90].tolist())
    ]
    raw[10] ^= 1  # damage in the first frame, made for the test
    reader = frames.FrameReader(io.BytesIO(raw))
    assert [i for i, _ in reader.read([90])] == [90]
    with pytest.raises(Exception):
        list(reader.read([1]))


@pytest.mark.parametrize("seed", range(5))
def test_plan_is_as_good_as_best_fit_over_pieces(seed):
    rng = np.random.default_rng(seed)
    lengths = sorted(rng.integers(1, 101, 400).tolist() + [100] * 5 + [33] * 40, reverse=True)
    free = []
    for n in lengths:
        fit = min((i for i in range(len(free)) if free[i] >= n), key=lambda i: free[i], default=None)
        if fit is None:
            free.append(100 - n)
        else:
            free[fit] -= n
    plan = packing.plan_slots(dict(zip(*np.unique(lengths, return_counts=True), strict=True)), 100)
    ends = plan["first_sequence"].max() + 1
    assert ends <= len(free) + 5  # the last run may reach further than its first sequence
    assert packing.plan_slots({}, 100).empty


def test_packing_leaves_no_gap(spark, odd_docs):
    more = spark.createDataFrame([(1000 + i, "word " * (i % 90)) for i in range(2000)], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(more)
    got = packing.pack_documents(docs, vocabulary_path(BYTE_VOCABULARY), end_id=2, capacity=128).toPandas()
    for _, seq in got.sort_values("offset").groupby("sequence_id"):
        ends = seq["offset"] + seq["length"]
        assert seq["offset"].tolist() == [0, *ends.tolist()[:-1]] and ends.max() <= 128
    for i, text in enumerate(ODD):
        ids = np.array([*library_ids(BYTE_VOCABULARY, text), 2], "<u4")
        own = got[got["doc_id"] == i].sort_values("piece")
        assert own["length"].sum() == len(ids) and (own["length"].iloc[1:] == 128).all()
        for row in own.itertuples():
            assert row.ids_crc32 == zlib.crc32(ids[row.start : row.start + row.length].tobytes())
    assert got["sequence_id"].nunique() <= -(-got["length"].sum() // 128) * 1.02 + 1
    assert packing.pack_documents(docs.limit(0), vocabulary_path(BYTE_VOCABULARY)).count() == 0
