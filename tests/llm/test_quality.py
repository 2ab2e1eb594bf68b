import re
from collections import Counter

import numpy as np
from llm.rows import documents, empty, prose

from tablecraft.llm.quality import RULES, Rule, cascade_order, quality_cascade

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    inside = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_measures_match_a_plain_count(spark):
    docs = documents(spark)
    expected = Counter((r.doc_id, *measured(r.text)) for r in docs.collect())
    found = Counter(tuple(r)[:6] for r in quality_cascade(docs, reported=MEASURES).collect())
    assert found == expected


def test_verdict_is_the_same_in_any_order_and_keeps_prose(spark):
    docs = documents(spark)
    forward = Counter(map(tuple, quality_cascade(docs, RULES).collect()))
    assert forward == Counter(map(tuple, quality_cascade(docs, RULES[::-1]).collect()))
    assert sorted(r.name for r in cascade_order(docs)) == sorted(r.name for r in RULES)
    clean = spark.createDataFrame([(1, prose(3, 200)), (2, "NO!! WAY!! " * 9 + "STOP!! THIS!! NOW!!"), (3, "a | b | c | d | e | f | g | h")], "doc_id long, text string")
    assert dict(map(tuple, quality_cascade(clean).collect())) == {1: True, 2: False, 3: False}


def test_rules_on_reported_measures_come_before_costly_ones(spark):
    texts = [prose(i, 300) + " # $ %" * 40 for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    order = cascade_order(docs, rules=[Rule("repeats", lambda m: m.n_repeat_words >= 0), Rule("sorted", lambda m: np.array([len(sorted(t)) > 0 for t in m.texts.to_pylist()]))], reported=MEASURES)
    assert [r.name for r in order] == ["repeats", "sorted"]


def test_empty_table(spark):
    docs = empty(spark)
    assert quality_cascade(docs, cascade_order(docs), MEASURES).collect() == []
