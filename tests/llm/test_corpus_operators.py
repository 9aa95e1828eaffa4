"""Deduplication, classifiers and language model against brute force on small made-up tables."""

import hashlib
import random
import zlib

import numpy as np
import pytest
import xxhash

from clvforge.llm import bpe, embeddings, exact, hmm, language, links, packing, passages, quality, simhash
from clvforge.llm.common import stored
from clvforge.llm.jobs import BYTE_VOCABULARY, WORD_VOCABULARY, vocabulary_path

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def invented(rng, n):
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    base = [invented(rng, rng.randint(1, 120)) for _ in range(60)]
    phrase = invented(rng, 12)
    odd = [None, "", " \n ", "É", "é", "ab " * 400, "ab " * 399 + "x"]
    return [
        *base, *odd, *(t.upper() for t in base[:10]), *(t + " end" for t in base[20:40]), *base[:5] * 3,
        *(phrase + " " + t for t in base[:30]), base[3] + base[4],
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "clash", "en" if i % 2 else None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, lang string, hash long").repartition(4)


def smallest_reachable(ids, linked):
    labels = dict(zip(ids, ids, strict=True))
    while True:
        before = dict(labels)
        for a, b in linked:
            labels[a] = labels[b] = min(labels[a], labels[b])
        if before == labels:
            return labels


def test_exact_duplicates(docs, texts):
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault((t or "").translate(UPPER), []).append(i)
    got = exact.mark_duplicates(docs).collect()
    assert len(got) == len(texts)
    for row in got:
        text = (row["text"] or "").translate(UPPER)
        own = groups[text]
        want = (max(own), len(own), row["doc_id"] == max(own), hashlib.sha256(text.encode()).hexdigest())
        assert (row["keep_id"], row["group_size"], row["kept"], row["text_sha256"]) == want
    assert exact.mark_duplicates(docs.limit(0)).count() == 0


def test_exact_duplicates_in_ranges(docs, texts, monkeypatch):
    want = {tuple(r) for r in exact.duplicate_ids(docs).collect()}
    assert want == {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in exact.mark_duplicates(docs).collect()}
    shuffled = []

    def counted(df, name):
        table = stored(df, name)
        if name == "possible-copies":
            shuffled.append(table.count())
        return table

    monkeypatch.setattr(exact, "stored", counted)
    monkeypatch.setattr(exact, "BITS_PER_ROW", 1000)
    monkeypatch.setattr(exact, "MAX_BLOCKS", 1)
    monkeypatch.setattr(exact, "FREQUENT", 30)  # some groups are frequent, others are not
    assert {tuple(r) for r in exact.duplicate_ids(docs).collect()} == want
    assert len(shuffled) > 1
    copies = sum(size > 1 for _, _, size, _, _ in want)
    assert copies <= sum(shuffled) <= copies + 3  # texts without a copy pass straight through


def test_simhash_groups(docs, texts):
    prints = []
    for t in texts:
        words = (t or "").translate(UPPER).split()
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)))
    near = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4]
    want = smallest_reachable(range(len(texts)), near)
    got = simhash.near_duplicate_groups(docs).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {
        i: (f"{prints[i]:016x}", want[i]) for i in want
    }
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_every_pair_within_the_radius_meets_in_a_table():
    rng = random.Random(2)
    for turn in range(3):
        masks = simhash.covering_masks(4, turn)
        for _ in range(2000):
            apart = sum(1 << b for b in rng.sample(range(64), 4))
            assert any(not apart & m for m in masks)


def test_large_bucket_keeps_every_link():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 3, dtype=np.uint64)
    flips = np.zeros(5000, np.uint64)
    for _ in range(6):
        flips |= np.uint64(1) << rng.integers(0, 64, 5000, dtype=np.uint64)
    bits = np.unique(centres[rng.integers(0, 3, 5000)] ^ flips)
    labels = simhash.link_bucket(bits, 4)
    plain = np.arange(len(bits))
    for i in range(len(bits)):
        near = np.flatnonzero(np.bitwise_count(bits ^ bits[i]) <= 4)
        plain = links.join_labels(plain, np.full(len(near), i), near)
    assert (labels == plain).all()


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, 3), (3, 7), (5, 5)]
    got = {r["node"]: r["component"] for r in links.components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {3: 3, 7: 3}


@pytest.mark.parametrize(("common", "shard_bytes"), [(1, 3 << 20), (1000, 3 << 20), (1, 1500)])
def test_repeated_passages(docs, texts, monkeypatch, common, shard_bytes):
    monkeypatch.setattr(passages, "COMMON", common)
    monkeypatch.setattr(passages, "SHARD_BYTES", shard_bytes)  # small ones divide keys among shards
    seen, want = set(), {}
    for i, t in enumerate(texts):
        raw = (t or "").encode()
        cut = np.zeros(len(raw) + 1, bool)
        for p in range(len(raw) - passages.LENGTH + 1):
            passage = raw[p : p + passages.LENGTH]
            if passage in seen:
                cut[p : p + passages.LENGTH] = True
            seen.add(passage)
        kept = bytes(b for b, c in zip(raw, cut) if not c)
        spans = int(cut[0]) + int((cut[1:] & ~cut[:-1]).sum())
        want[i] = (len(raw), len(raw) - len(kept), spans, hashlib.sha256(kept).hexdigest())
    got = passages.without_repeats(docs).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in got} == want
    assert passages.without_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("letters", [b"a", b"ab\0", bytes(range(256))])
def test_equal_passages_of_one_shard(letters):
    rng = random.Random(len(letters))
    part = bytes(rng.choices(letters, k=300))
    text = part + bytes(rng.choices(letters, k=200)) + part[:250] + part[120:] + b"\0" * 130
    raw = np.frombuffer(text, np.uint8)
    assert (np.argsort(passages.suffix_ranks(raw)) == sorted(range(len(text)), key=lambda i: text[i:])).all()
    found = [text[i : i + passages.LENGTH] for i in range(len(text) - passages.LENGTH + 1)]
    got = passages.equal_passages(raw).tolist()
    assert len(set(zip(got, found, strict=True))) == len(set(got)) == len(set(found))


def test_near_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(600, 16))
    vectors[300:400] = vectors[:100] + rng.normal(size=(100, 16)) * 0.4  # near the threshold
    vectors[400:450] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None], [float("inf")] * 16, [1.0, 2.0]]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    got = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas()
    got = got.set_index("vec_id").sort_index()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    assert got["n_links"].loc[:599].sum() >= 0.99 * near.sum()
    assert (got["n_links"].loc[:599].to_numpy() <= near.sum(axis=1)).all()
    assert (got["n_links"].loc[400:449] >= 50).all()
    assert (got.loc[1000:, "n_links"] == 0).all() and got.loc[1000:, "kept"].all()


@pytest.mark.parametrize("groups", [1, 40])
def test_no_link_between_many_cells_is_lost(spark, monkeypatch, groups):
    monkeypatch.setattr(embeddings, "CELL_ROWS", 20, raising=False)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(groups, 16))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    vectors = centres[rng.integers(0, groups, 2400)] + rng.normal(size=(2400, 16)) * 0.08
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    got = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas()
    got = got.set_index("vec_id").sort_index()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    assert near.any() and (got["n_links"].to_numpy() == near.sum(axis=1)).all()
    labels = links.join_labels(np.arange(len(vectors)), *np.nonzero(near))
    assert (got["component_id"].to_numpy() == labels).all()


def test_language_of_unseen_texts(spark):
    rng = random.Random(5)
    letters = {"xa": "abcdefg", "xb": "efghijk", "xc": "klmnoé"}  # languages made up for the test
    rows = []
    for i in range(300):
        lang = ("xa", "xb", "xc")[i % 3]
        text = " ".join("".join(rng.choices(letters[lang], k=4)) for _ in range(30))
        rows.append((i, text, lang if i % 7 else None))
    rows += [(900, None, "xa"), (901, "", "xb"), (902, "12 !?", None), (903, "ЖЖ", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in language.identify_languages(df, language.learn_languages(df)).collect()}
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got.values())
    assert all(got[i]["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) for i in got)
    right = [got[i]["lang_pred"] == ("xa", "xb", "xc")[i % 3] for i in range(300) if got[i]["held_out"]]
    assert np.mean(right) > 0.95
    assert [got[i]["lang_pred"] for i in (900, 901, 902)] == ["und"] * 3
    assert language.identify_languages(df.limit(0), language.learn_languages(df.limit(0))).count() == 0


def test_quality_of_unseen_texts(spark):
    rng = random.Random(6)
    rows, marks = [], []
    for i in range(400):
        good = i % 4 > 0
        text = invented(rng, 40) if good else "".join(rng.choices("abc#%&", k=200))
        rows.append((i, text if i % 50 else None, "clash"))
        marks.append((i, int(good), None))
    df = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    got = {r["doc_id"]: r for r in quality.score(df, quality.fit_on_labels(df, labels)).collect()}
    held = [i for i in got if zlib.crc32(str(i).encode()) % 5 == 0 and i % 50]
    assert len(got) == 400 and all(0 <= r["score"] <= 1 for r in got.values())
    assert np.mean([got[i]["predicted"] == int(i % 4 > 0) for i in held]) > 0.95
    nothing = quality.fit_on_labels(df, labels.limit(0))
    assert quality.score(df, nothing).count() == 400


def test_likelihood_equals_the_sum_over_paths():
    rng = np.random.default_rng(7)
    model = hmm.HiddenMarkov.first(rng.integers(0, 5, hmm.SYMBOLS))
    batch = [rng.integers(0, hmm.SYMBOLS, n).astype(np.uint16) for n in (3, 1, 2)]
    for symbols, got in zip(batch, model.log10(batch), strict=True):
        paths = np.log10(_all_paths(model, symbols))
        assert got == pytest.approx(paths)


def _all_paths(model, symbols):
    import itertools

    total = 0.0
    for path in itertools.product(range(hmm.STATES), repeat=len(symbols)):
        p = model.start[path[0]] * model.emit[symbols[0], path[0]]
        for a, b, s in zip(path, path[1:], symbols[1:], strict=False):
            p *= model.move[a, b] * model.emit[s, b]
        total += p
    return total


def test_language_model_scores(docs, texts, monkeypatch):
    monkeypatch.setattr(hmm, "KNOWN_EVERYWHERE", 50)  # so that most words are joined
    got = {r["doc_id"]: r for r in hmm.score_texts(docs).collect()}
    words = [hmm.words(t) for t in texts]
    held = [zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(texts))]
    counts = {}
    for own, out in zip(words, held, strict=True):
        for w in own if not out else []:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for i, own in enumerate(words):
        row = got[i]
        base = sum(np.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert row["base_score"] == pytest.approx(base)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert np.isfinite(row["score"]) and row["held_out"] == held[i]
    assert hmm.score_texts(docs.limit(0)).count() == 0


def test_null_and_repeated_ids_stay_exact(spark):
    rng = random.Random(12)
    large = (1 << 60) + 1
    own = [invented(rng, n) for n in (40, 30, 20, 50)]
    ids = [large, None, 7, 7]
    df = spark.createDataFrame([(i, t, "xx") for i, t in zip(ids, own, strict=True)], "doc_id long, text string, lang string").coalesce(1)
    vocabularies = vocabulary_path(WORD_VOCABULARY), vocabulary_path(BYTE_VOCABULARY)
    found = [
        simhash.near_duplicate_groups(df), language.identify_languages(df, language.learn_languages(df)), passages.without_repeats(df),
        bpe.round_trip_digests(df, vocabularies[0]), packing.pack_documents(df, vocabularies[1]), hmm.score_texts(df),
    ]
    for result in found:
        assert sorted((r["doc_id"] for r in result.collect()), key=str) == sorted(ids, key=str)
    scores = {(r["doc_id"], r["n_tokens"]): r["n_known"] for r in found[-1].collect()}
    assert scores.keys() == {(i, len(t.split()) + 1) for i, t in zip(ids, own, strict=True)}
    assert all(known <= tokens for (_, tokens), known in scores.items())


def test_numbers_are_no_letters():
    model = language.LanguageModel.learn({"xx": "some text"})
    assert model.identify(["½ ² ① Ⅷ 12", "a½"])["lang_pred"].tolist() == ["und", "xx"]


def test_languages_are_learned_from_whole_texts(spark):
    # Made-up texts that begin with the same long header in both languages.
    rng = random.Random(13)
    rows = []
    for i in range(80):
        own = "abcdef" if i % 2 else "ghijkl"
        rows.append((i, "x" * 3000 + " " + " ".join("".join(rng.choices(own, k=4)) for _ in range(700)), "xa" if i % 2 else "xb"))
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    tests = spark.createDataFrame([(1, "fade bead"), (2, "high jig")], "doc_id long, text string")
    got = language.identify_languages(tests, language.learn_languages(df)).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in got] == ["xa", "xb"]
