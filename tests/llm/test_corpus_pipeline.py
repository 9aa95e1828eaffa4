"""The stages from documents to sequences on small made-up tables."""

import random

import corpus_pipeline


def test_repeated_rows_and_missing_ids_lose_no_text(spark, tmp_path):
    rng = random.Random(9)
    # Texts and ids are made up for the test.
    a, b, c, d, e, f = ("".join(rng.choices("abcdefgh    ", k=400)).strip() for _ in range(6))
    large = (1 << 60) + 1
    rows = [(1, a), (1, a), (None, b), (None, b), (None, c), (5, d), (5, e), (large, f), (None, f + "  ")]
    own = ("mine", 7, "x", None, -1, "y")  # in columns named like those that the operators add
    schema = "doc_id long, text string, n_chars long, kept string, score int, predicted string, hash string, row_id long, document string"
    docs = spark.createDataFrame([(*r, len(r[1]), *own) for r in rows], schema).repartition(3)
    columns = docs.columns
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[1:-1]):
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
    assert docs.columns == columns and {tuple(r)[3:] for r in docs.collect()} == {own}
    left = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert sorted(left, key=str) == sorted([(1, a), (None, b), (None, c), (5, d), (5, e), (large, f)], key=str)
    packed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert sorted((r["doc_id"] for r in packed), key=str) == sorted([1, None, None, 5, 5, large], key=str)


def test_the_whole_pipeline(spark, tmp_path):
    rng = random.Random(4)
    # Documents made up for the test; junk is labelled 0.
    good = [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(30, 90))) for _ in range(120)]
    junk = ["".join(rng.choices("#%&$ xq", k=300)) for _ in range(40)]
    texts = good + junk + good[:10] + [good[20] + " " + good[21][:30]]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 120)) for i in range(160)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    rejected = corpus_pipeline.keep_good(spark, docs, str(tmp_path))
    assert rejected.columns == docs.columns and {r["score"] for r in rejected.collect()} == {"mine"}
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert not packed & set(range(120, 160)) and not packed & set(range(10))
    assert set(range(22, 120)) <= packed and set(range(160, 170)) <= packed
