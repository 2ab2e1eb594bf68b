import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from llm.rows import documents, empty, prose

from tablecraft.llm.resampling import benchmark_like_documents, resample


def plain_resampling(rows, target, longest, percent=10):
    def buckets(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [crc32(run.encode()) % 10_000 for run in runs]

    own, wanted = (Counter(b for text in texts for b in buckets(text)[1]) for texts in ([t for _, t in rows], target))
    all_own, all_wanted = sum(own.values()), sum(wanted.values())
    scored = []
    for doc_id, text in rows:
        n_words, found = buckets(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (all_own + 10_000) / ((own[b] + 1) * (all_wanted + 10_000)))) for b in found]
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        scored.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n_words >= 20))
    order = sorted((s for s in scored if s[4]), key=lambda s: (-s[3], s[0] is not None, s[0]))
    drawn = order[: percent * len(order) // 100]
    return Counter([(*s[:4], None) for s in order[len(drawn) :] + [s for s in scored if not s[4]]] + [(*s[:4], rank) for rank, s in enumerate(drawn, 1)])


def test_draw_matches_a_plain_computation(spark, tmp_path):
    docs = documents(spark, [prose(i, 60) for i in range(200, 230)])
    target = [prose(500, 40), "East-west 12 Straße 東京", None, ""]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert Counter(map(tuple, benchmark_like_documents(spark, str(tmp_path)).collect())) == plain_resampling(rows, target, 1)
    wide = resample(docs, spark.read.parquet(f"{tmp_path}/benchmark.parquet"), percent=50, longest=3)
    assert Counter(map(tuple, wide.collect())) == plain_resampling(rows, target, 3, 50)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert [tuple(r)[:3] for r in resample(docs, empty(spark)).orderBy("doc_id").collect()] == [(1, 3, plain_resampling([(1, "a b"), (2, None)], [], 2).most_common()[0][0][2]), (2, 0, 0)]
    assert resample(empty(spark), docs).collect() == []


def test_texts_like_the_target_are_drawn_more_often(spark):
    like = [" ".join(f"w{(i * 7 + j) % 90}" for j in range(60)) for i in range(200)]
    other = [" ".join(f"v{(i * 7 + j) % 90}" for j in range(60)) for i in range(800)]
    docs = spark.createDataFrame(list(enumerate(like + other)), "doc_id long, text string")
    drawn = [r.doc_id for r in resample(docs, docs.where("doc_id < 20")).where("rank is not null").collect()]
    assert len(drawn) == 100 and sum(i < 200 for i in drawn) > 80
