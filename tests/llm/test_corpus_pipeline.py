"""Stages of the corpus pipeline on documents with missing and shared ids."""

import corpus_pipeline


def test_one_row_of_each_group_stays(spark):
    texts = [" ".join(f"{letter}{i * i}" for i in range(60)) for letter in "abcde"]
    rows = [(3, texts[0]), (3, texts[0]), (2, texts[0]), (None, texts[0]),  # a copy with the smallest id
            (None, texts[1]), (None, texts[2]), (None, texts[2]),  # no ids at all
            (7, texts[3]), (7, texts[4])]  # different texts under one id
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string").repartition(3)
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["text"], r["doc_id"]) for r in kept.collect()) == list(zip(texts, (2, None, None, 7, 7)))


def documents(spark, folder, rows):
    """A documents table with a column that clashes with names the stages could use."""
    schema = "doc_id long, text string, lang string, source string, n_chars long, _row string"
    spark.createDataFrame([(i, t, "en", s, len(t or ""), "r") for i, t, s in rows], schema).write.parquet(
        f"{folder}/documents.parquet")


def test_all_stages(spark, tmp_path):
    """Made-up texts: a copy, a shared passage, an address, and rows without words go through every stage."""
    words = lambda seed, n: " ".join(f"{seed}{i * i % 997}" for i in range(n))
    shared = words("s", 30)
    rows = [(1, words("a", 50), "x"), (2, words("a", 50), "y"), (3, f"{words('b', 40)} {shared}", "x"),
            (4, f"{words('c', 40)} {shared} mail ann.lee@example.com", "y"), (None, words("d", 60), None),
            (5, None, "x"), (6, "", "x"), (7, "too short", "y")]
    documents(spark, tmp_path, rows)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == {1, 3, 4, None}
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{tmp_path}/{name.replace(' ', '-')}"
        stage(spark, docs, str(tmp_path)).write.parquet(path)
        kept = spark.read.parquet(path)
        assert kept.columns == docs.columns and {r["_row"] for r in kept.select("_row").collect()} == {"r"}
        docs = kept
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert texts[3].endswith(shared) and shared not in texts[4] and "ann.lee" not in texts[4]


def test_an_empty_table_gives_no_sequences(spark, tmp_path):
    documents(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
