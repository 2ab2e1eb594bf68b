import random

import numpy as np
from llm.rows import documents, prose
from oracle import assert_same_bag
from pyspark.sql import functions as F

from tablecraft.llm import divergence
from tablecraft.llm.divergence import SOURCE_DIVERGENCE_SQL, document_source_divergence, source_divergence


def written(docs, folder):
    docs.repartition(1).write.parquet(f"{folder}/parts")
    (part,) = folder.glob("parts/*.parquet")
    part.rename(folder / "documents.parquet")
    return str(folder)


def odd_documents(spark):
    texts = documents(spark, [prose(i, 30) + " Überraschung " * (i % 3) + f"only{chr(97 + i % 7)}" * 9 for i in range(100, 160)]).select("doc_id", "text")
    lang = F.when(F.col("doc_id") % 11 == 0, None).when(F.col("doc_id") % 3 == 0, "").when(F.col("doc_id") % 3 == 1, "de").otherwise("en")
    return texts.withColumn("lang", lang).withColumn("source", F.when(F.col("doc_id") % 7 != 0, F.concat(F.lit("s"), F.col("doc_id") % 7))).withColumn("term", F.lit(1))


def test_matches_sql(spark, tmp_path):
    folder = written(odd_documents(spark), tmp_path)
    assert_same_bag(document_source_divergence(spark, folder), folder, SOURCE_DIVERGENCE_SQL)


def test_parts_and_blocks_change_nothing(spark, monkeypatch):
    docs = odd_documents(spark)
    whole = sorted(map(str, source_divergence(docs).collect()))
    monkeypatch.setattr(divergence, "PART_ROWS", 40)
    monkeypatch.setattr(divergence, "PART_PAIRS", 15)
    assert sorted(map(str, source_divergence(docs).collect())) == whole


def test_sources_without_terms_are_compared(spark):
    docs = spark.createDataFrame([("12", "en", "a"), (None, "en", "b"), ("x", "de", "a")], "text string, lang string, source string")
    assert sorted(map(tuple, source_divergence(docs).collect())) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]
    assert source_divergence(docs.limit(0)).collect() == []


def test_pointers_sort_like_words():
    rng = random.Random(3)
    words = ["".join(rng.choice("ab") for _ in range(rng.choice([1, 3, 7, 8, 9, 16, 17, 70, 71, 90]))) for _ in range(3000)]
    words += ["c" * 200 + rng.choice("xy") for _ in range(50)]
    letters = np.frombuffer(("\0".join(words) + "\0" * 8).encode(), np.uint8)
    sizes = np.array([len(w) for w in words])
    slices = np.array([rng.randrange(3) for _ in words])
    order, firsts = divergence.sort_pointers(letters, np.cumsum(sizes + 1) - sizes - 1, sizes, slices)
    runs = [[(slices[i], words[i]) for i in run] for run in np.split(order, firsts[1:])]
    assert all(len(set(run)) == 1 for run in runs) and len({run[0] for run in runs}) == len(runs) == len(set(zip(slices, words, strict=True)))
    assert all((np.diff(run) > 0).all() for run in np.split(order, firsts[1:]))
