import corpus_pipeline
from llm.rows import prose

PRIVATE = "write to some.one@mail.example.com"  # made up for the test


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    item = prose(900, 40)
    texts = [prose(1, 200), prose(1, 200), prose(2, 150) + " " + item, "12 345 !!", None, prose(3, 80) + " " + PRIVATE, prose(4, 90), prose(5, 90)]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)] + [(7, texts[7], "en", "s", 1), (None, prose(6, 70), "en", "s", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append(sorted(str(r.doc_id) for r in docs.collect()))
    assert kept[0] == ["0", "1", "2", "5", "6", "7", "7", "None"]
    assert kept[1] == ["0", "2", "5", "6", "7", "None"]
    assert kept[2] == kept[3] == ["0", "5", "6", "7", "None"]
    assert docs.where("doc_id = 5").first().text == texts[5].replace("some.one@mail.example.com", "<email>")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert packed == {0, 5, 6, 7, None}


def test_copies_with_a_similarity_of_four_fifths_go(spark, tmp_path):
    words = [f"w{i}" for i in range(104)]
    changed = words[:50] + ["other"] + words[51:80] + ["another"] + words[81:]  # 90 of 110 shingles are shared
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed)), (3, prose(5, 90))], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path)).collect()) == [1, 3]


def test_texts_without_language_labels_stay(spark, tmp_path):
    docs = spark.createDataFrame([(1, prose(1, 40), None), (2, "12 345 !!", None), (3, None, None), (4, "東京は夜", None)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).collect()) == [1, 4]


def test_clashing_columns_and_empty_tables_pass_every_stage(spark, tmp_path):
    clashing = "doc_id long, text string, lang string, source string, n_chars int, spans string, row_key long, carried int, `a b` string, score double"
    rows = [(i, prose(i % 4, 60 + i % 4), "en", "s", 1, "kept", 7, i, "x", 0.5) for i in range(6)]
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for given, kept in ((rows, [0, 1, 2, 3]), ([], [])):
        docs = spark.createDataFrame(given, clashing)
        columns = docs.columns
        for name, stage in corpus_pipeline.STAGES[:-1]:
            stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{len(given)}-{name}")
            docs = spark.read.parquet(f"{tmp_path}/{len(given)}-{name}")
            assert docs.columns == columns
        assert sorted(r.doc_id for r in docs.collect()) == kept and all(r.spans == "kept" and r.row_key == 7 and r.carried == r.doc_id for r in docs.collect())
        assert {r.doc_id for r in corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).collect()} == set(kept)


def test_documents_stay_out_of_python_while_languages_are_told(spark, tmp_path):
    rows = [(1, prose(1, 40), "en"), (1, "12 345 !!", "en"), (None, "12 345 !!", None), (None, prose(2, 40), None), (2, None, "en"), (None, None, None), (3, prose(3, 40), "en"), (3, prose(3, 40), "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs.write.parquet(f"{tmp_path}/documents")
    kept = corpus_pipeline.keep_known_languages(spark, spark.read.parquet(f"{tmp_path}/documents"), str(tmp_path))
    assert "InArrow" not in kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, kept.collect())) == sorted(str(r) for r in docs.collect() if r.text and "12" not in r.text)
