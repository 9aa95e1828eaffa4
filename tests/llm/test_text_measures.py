"""Periodic runs and tokeniser fertility against plain loops, on texts made up for the test."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from clvforge.llm import fertility, periodic

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, lang string, runs string, language string, kept int, length_class string"


def plain_runs(words, least=12):
    """Every run by comparing the text with itself at each distance, the smallest first."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j - i >= p and j - i + p >= least:
                found.setdefault((i, j - i + p), p)
            i = j + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def periodic_texts():
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "one", "a b " * 5, "a b " * 6, "é é \x1c " * 7, "x " * 5000, "abc" * 50_000]
    for _ in range(150):
        words = rng.choices("abc" if rng.random() < 0.5 else "abcdefgh", k=rng.randint(0, 150))
        if rng.random() < 0.5:
            at, period = rng.randrange(len(words) + 1), rng.randint(1, 9)
            words[at:at] = (rng.choices("abcdefgh", k=period) * 12)[: rng.randint(period, 60)]
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    return texts + texts[20:30]


@pytest.fixture(scope="module", params=[300, 200_000])
def batch_words(request):
    return request.param


def test_periodic_runs(spark, monkeypatch, batch_words):
    monkeypatch.setattr(periodic, "BATCH_WORDS", batch_words)
    texts = periodic_texts()
    rows = [(i, t, None, "clash", "clash", 1, "clash") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {r["doc_id"]: r for r in periodic.periodic_runs(df).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        want = plain_runs(words) if len(words) < 2000 else [(0, 1, len(words))]
        assert [(r["start"], r["period"], r["length"]) for r in got[i]["runs"]] == want
        again = {k for start, period, length in want for k in range(start + period, start + length)}
        assert got[i]["collapsed_text"] == " ".join(w for k, w in enumerate(words) if k not in again)
    assert periodic.periodic_runs(df.limit(0)).count() == 0


def test_null_and_repeated_ids_keep_their_rows(spark):
    large = 2**60 + 1
    rows = [(None, "a " * 20), (large, "b c " * 20), (large, "d"), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = [(r["doc_id"], len(r["runs"])) for r in periodic.periodic_runs(df).collect()]
    assert got == [(None, 1), (large, 1), (large, 0), (None, 0)]
    judged = fertility.judge_texts(df, model_path(), language_column=None).collect()
    assert {(r["doc_id"], r["n_words"]) for r in judged} == {(None, 0), (None, 20), (large, 1), (large, 40)}


def test_grid_is_cut_into_bounded_parts(monkeypatch):
    monkeypatch.setattr(periodic, "GRID_PAIRS", 50)
    words = np.array([0, 1, 2] * 40 + [5] * 30)
    runs = periodic.find_runs(words, np.array([120, 30]))
    assert runs.to_numpy().tolist() == [[0, 0, 120, 3], [1, 0, 30, 1]]


def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def plain_measures(text):
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    repeated = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside)


def test_measures_and_verdicts(spark):
    rng = random.Random(4)
    common = ["the", "house", "and", "water", "under", "light", "of", "people", "small", "morning", "paper", "road", "with", "garden"]
    prose = [" ".join(rng.choices(common, k=rng.randint(70, 90))) for _ in range(80)]
    garbled = ["".join(rng.choices("qxzj%$ #kvw", k=500)) for _ in range(3)]
    odd = [None, "", "\n\n", "a b c a b c\na b c\r\na b c\n a b c", "one two \x1f|<>", "Жук летит " * 3, "word" * 20_000, "日本語" * 100]
    texts = prose + garbled + odd + prose[:1] * 200  # the copies must not decide what is usual
    rows = [(i, t, "en" if t in prose or t in garbled else None, "clash", "clash", 1, "clash") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {r["doc_id"]: r for r in fertility.judge_texts(df, model_path()).collect()}
    assert len(got) == len(texts)
    model = sentencepiece.SentencePieceProcessor(model_file=model_path())
    for i, text in enumerate(texts[:91]):
        row, text = got[i], text or ""
        measures = plain_measures(text)
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == measures
        assert row["base_failed"] == (measures[0] < 50 or measures[4] > measures[0] / 2)
        pieces = model.encode(text, out_type=str)
        shares = [c / len(pieces) for c in Counter(pieces).values()]
        assert row["n_tokens"] == len(pieces)
        assert row["chars_per_token"] == pytest.approx(len(text) / max(len(pieces), 1))
        assert row["byte_share"] == pytest.approx(sum(p.startswith("<0x") for p in pieces) / max(len(pieces), 1))
        assert row["token_entropy"] == pytest.approx(-sum(s * np.log2(s) for s in shares), abs=1e-9)
    assert all(got[i]["kept"] != got[i]["base_failed"] for i in range(80))
    assert not any(got[i]["kept"] for i in range(80, 83))
    assert [got[i]["language"] for i in range(88, 91)] == ["cyrillic", "latin", "cjk"]
    assert fertility.judge_texts(df.limit(0), model_path()).count() == 0
