from collections import Counter

import numpy as np
from llm.rows import documents, empty
from pyspark.sql import functions as F

from tablecraft.llm.language import UNDETERMINED, document_languages, fit_languages, identify_languages, label_words

GERMAN = "der Fluss und die alte Stadt liegen nicht weit von dem kleinen Haus entfernt und wir gehen morgen wieder"
ENGLISH = "the river and the old town are not far from the small house and we will walk there again tomorrow"
RUSSIAN = "река и старый город недалеко от маленького дома и завтра мы снова пойдём туда"


def brute_labels(scores, penalty):
    """Best labelling of one text by trying every one."""
    n, k = scores.shape
    grids = np.stack(np.meshgrid(*[range(k)] * n, indexing="ij"), -1).reshape(-1, n)
    totals = scores[np.arange(n), grids].sum(1) - penalty * (grids[:, 1:] != grids[:, :-1]).sum(1)
    return totals.max()


def test_labels_are_the_best_of_all_labellings():
    rng = np.random.default_rng(0)
    sizes = [5, 0, 1, 7, 3, 7]
    ends = np.cumsum(sizes)
    scores = rng.normal(size=(ends[-1], 3)).astype(np.float32)
    labels = label_words(scores, ends, 0.8)
    for end, size in zip(ends, sizes, strict=True):
        if size:
            own, got = scores[end - size : end], labels[end - size : end]
            total = own[np.arange(size), got].sum() - 0.8 * (got[1:] != got[:-1]).sum()
            assert abs(total - brute_labels(own, 0.8)) < 1e-4


def test_more_languages_than_a_byte_can_number():
    best = np.array([299, 299, 299, 0, 0, 0, 270, 270])
    assert (label_words(np.where(np.arange(300) == best[:, None], 0, -9).astype(np.float32), np.array([3, 8]), 2.0) == best).all()


def test_spans_of_a_mixed_text_and_texts_without_letters(spark):
    rows = [(i, text, lang) for i, (text, lang) in enumerate([(GERMAN, "de"), (ENGLISH, "en"), (RUSSIAN, "ru")] * 5)]
    model = fit_languages(spark.createDataFrame([*rows, (99, None, "en"), (98, GERMAN, None)], "doc_id long, text string, lang string"))
    texts = [GERMAN + " " + GERMAN + " " + ENGLISH, "  \n", None, "123 456 !!", "город"]
    found = {r.doc_id: r for r in identify_languages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()}
    n = len(GERMAN.split())
    assert [tuple(s) for s in found[0].spans] == [("de", 0, 2 * n), ("en", 2 * n, 2 * n + len(ENGLISH.split()))]
    assert found[0].lang_pred == "de" and 0.5 < found[0].score < 1
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == [UNDETERMINED] * 3 + ["ru"]
    assert found[1].spans == []
    assert identify_languages(documents(spark), model).count() == documents(spark).count()


def test_without_training_rows_everything_is_undetermined(spark):
    model = fit_languages(empty(spark))
    assert {r.lang_pred for r in identify_languages(documents(spark), model).collect()} == {UNDETERMINED}
    assert identify_languages(empty(spark), model).collect() == []


def test_held_out_documents_are_labelled_right(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").where(F.col("lang").isNotNull())
    right = Counter(r.lang == r.lang_pred for r in docs.join(document_languages(spark, sf_mid).where("held_out"), "doc_id").collect())
    assert right[True] > 0.97 * right.total()
