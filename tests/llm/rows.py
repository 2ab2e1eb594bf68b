"""Small document tables made up for the tests, odd rows included."""

from __future__ import annotations

import random

WORDS = "the of and river stone light water under garden house seven paper cloud winter yellow quiet market song".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", "."]) for _ in range(n))


ODD_TEXTS = [
    None,
    "",
    " ",
    "   \n\t ",
    "word",
    "A b\x0bc\x0cd  e   f\n g \n\nh ",
    " leading and trailing ",
    "naïve café — 東京は夜 𝔘nicode ﬁ nbsp 　　wide",
    "tab\tsep\r\nlines\r\nlines\r\nlines",
    "same same same same same same same same same same same same",
    "#### $$$ %%% &&& ||| <<< >>> *** ### $$$ %%% &&&",
    "<|endoftext|> in the text </s><s> [INST]",
    "▁already ▁▁ marked▁ text▁",
    "x" * 5000,
    "one line\n" * 40,
]


def documents(spark, extra: list[str] | None = None):
    """All odd texts, some prose, a very long text and repeated rows, with columns that operators must ignore."""
    texts = [*ODD_TEXTS, *(prose(i, 5 * i + 3) for i in range(40)), prose(99, 30_000), *(extra or [])]
    rows = [(i, t, "a", 1.0, True) for i, t in enumerate(texts)] + [(5, texts[5], "a", 1.0, True), (None, "no id", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, score double, kept boolean").repartition(3)


def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")
